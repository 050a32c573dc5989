"""Entry point for ``python -m repeatlens``."""

from repeatlens.cli import main

main()
