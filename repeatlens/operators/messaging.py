"""Retention email generation: derive the messaging angle, prompt and email text from a customer's churn reason."""

import re
from collections.abc import Callable, Iterator, Mapping
from string import Formatter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    map_from_arrays,
    regexp_count,
    substring_index,
    trim,
    when,
)

from repeatlens.functions.formatting import format_fixed, format_money, with_unit
from repeatlens.models.inputs import REPEAT_INPUTS
from repeatlens.schemas import CUSTOMER_KEY, PROBA, STRING, build_schema

# Generates an email from a prompt. It is pickled and sent to the executors; an exception fails only that draft.
TextWriter = Callable[[str], str]

GENERAL_ANGLE = "general"
# Top feature -> (angle if its SHAP value is negative, angle otherwise).
ANGLES_BY_FEATURE = {
    "avg_review_score": ("apology", GENERAL_ANGLE),
    "avg_freight": ("shipping_offer", GENERAL_ANGLE),
    "tenure_days": ("loyalty", "loyalty"),
    "avg_order_value": ("loyalty", "loyalty"),
}
# A formatted reason keeps the sign of its SHAP value even when the value rounds to zero.
_NEGATIVE_SHAP_MARKER = "(-"

WORD_LIMIT = 120
# Terms that must not appear in customer-facing text: feature names and scoring terminology.
_INTERNAL_TERMS_PATTERN = rf"(?i)\b({'|'.join(REPEAT_INPUTS)}|churn|likelihood|probability|scores?|shap|shapley)\b"

GREETING = "Hello,\n\n"
EMAIL_TEMPLATES = {
    "apology": (
        "Hello,\n\nWe are sorry that you had a poor experience with us, and we apologise for letting you down. "
        "We would like to put it right. Reply to this email and tell us what happened, and we will arrange a "
        "replacement or a refund.\n\nKind regards,\nCustomer Care"
    ),
    "shipping_offer": (
        "Hello,\n\nWe know that shipping costs add up, and delivery should never stand between you and something "
        "you want. Your next order comes with free shipping, whatever you choose.\n\nKind regards,\nCustomer Care"
    ),
    "loyalty": (
        "Hello,\n\nThank you for being our customer. We truly appreciate the trust you have placed in us, and as a "
        "token of our appreciation you get the first look at our new arrivals.\n\nKind regards,\nCustomer Care"
    ),
    GENERAL_ANGLE: (
        "Hello,\n\nPlenty has arrived in the shop since your last visit. Come back and have a look around: "
        "we would love to welcome you back.\n\nKind regards,\nCustomer Care"
    ),
}

PROMPT_TEMPLATE = """\
Draft a friendly, personal email that encourages this shopper to order from us again.

Background, for your eyes only:
Spent so far: {spend_text}
Typical order: {order_value_text}
Usual review: {review_text}
With us for: {tenure_text}
Chance of ordering again: {likelihood_text}
Main factor: {top_reason}

Let the main factor set the message.
After low reviews, open with an apology for the poor experience and offer to put it right.
After high freight, talk about delivery costs and make a shipping offer, free or cheaper.
For tenure or order value, show appreciation for their loyalty and do not apologise.
Otherwise, simply invite them back.

Never mention internal scores or any of the figures above. Keep the email under 120 words."""


def with_angle(customers: DataFrame) -> DataFrame:
    """Add ``top_reason``, ``top_feature`` and ``angle`` from ``churn_reason``, defaulting to the general angle."""
    top_reason = trim(substring_index("churn_reason", ";", 1))
    parsed = customers.withColumns(
        {"top_reason": top_reason, "top_feature": substring_index(top_reason, "=", 1)}
    )
    when_clauses = " ".join(
        f"WHEN '{feature}' THEN if(contains(top_reason, '{_NEGATIVE_SHAP_MARKER}'), '{negative_angle}', '{default_angle}')"
        for feature, (negative_angle, default_angle) in ANGLES_BY_FEATURE.items()
    )
    return parsed.withColumn(
        "angle", expr(f"CASE top_feature {when_clauses} ELSE '{GENERAL_ANGLE}' END")
    )


def with_prompt(customers: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Add formatted customer metrics and the ``prompt`` rendered from them. Apply :func:`with_angle` first."""
    formatted = customers.withColumns(
        {
            "spend_text": format_money(col("clv_target")),
            "order_value_text": format_money(col("avg_order_value")),
            "review_text": with_unit(format_fixed(col("avg_review_score"), 1), "/5"),
            "tenure_text": with_unit(format_fixed(col("tenure_days"), 0), " days"),
            "likelihood_text": with_unit(format_fixed(100 * col(PROBA), 1), "%"),
        }
    )
    prompt_parts = []
    for text, column, _, _ in Formatter().parse(template):
        prompt_parts += (
            [lit(text), coalesce(column, lit("unknown"))] if column else [lit(text)]
        )
    return formatted.withColumn("prompt", concat(*prompt_parts))


def with_email(
    customers: DataFrame,
    writer: TextWriter | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    """Add ``angle``, ``retention_email`` and ``error`` to scored customers.

    Without a ``writer``, the angle's template is used and no Python worker is needed. A writer is called once per row
    across ``concurrency`` tasks on every evaluation, so materialize the result before reusing it. A failed draft has
    a null email and the failure reason in ``error``.
    """
    angle_df = with_angle(customers)
    if writer is None:
        return angle_df.withColumns(
            {"retention_email": get_email_template(), "error": lit(None).cast(STRING)}
        )

    def draft_emails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drafts = [
                _draft_email(writer, prompt) for prompt in batch["prompt"].to_pylist()
            ]
            emails, errors = (
                pa.array([draft[index] for draft in drafts], pa.string())
                for index in (0, 1)
            )
            yield batch.append_column("retention_email", emails).append_column(
                "error", errors
            )

    prompts = with_prompt(
        angle_df.repartition(concurrency, CUSTOMER_KEY) if concurrency else angle_df
    )
    return prompts.mapInArrow(
        draft_emails,
        build_schema(*prompts.schema, retention_email=STRING, error=STRING),
    )


def with_validated_email(
    customers: DataFrame,
    writer: TextWriter | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    """Apply :func:`with_email`, falling back to the template for failed or invalid drafts.

    A draft is invalid if it is too long or contains internal terms. ``error`` records why a draft was replaced.
    """
    drafts = with_email(customers, writer, concurrency)
    if writer is None:
        return drafts
    email = col("retention_email")
    validation_error = when(
        regexp_count(email, lit(r"\S+")) >= WORD_LIMIT, f"not under {WORD_LIMIT} words"
    )
    validation_error = validation_error.when(
        email.rlike(_INTERNAL_TERMS_PATTERN), "mentions internal figures"
    )
    validated = drafts.withColumn("error", coalesce("error", validation_error))
    return validated.withColumn(
        "retention_email", when(isnull("error"), email).otherwise(get_email_template())
    )


def get_email_template() -> Column:
    """Return the template for each row's ``angle``. Every template starts with ``GREETING``."""
    return _map_lookup(EMAIL_TEMPLATES, col("angle"))


def template_writer(prompt: str) -> str:
    """Return the template for the main factor in the default prompt. Serves as an offline ``TextWriter``."""
    match = re.search(r"^Main factor: (\w+)=(.*)$", prompt, re.MULTILINE)
    if not match or match[1] not in ANGLES_BY_FEATURE:
        return EMAIL_TEMPLATES[GENERAL_ANGLE]
    negative_angle, default_angle = ANGLES_BY_FEATURE[match[1]]
    return EMAIL_TEMPLATES[
        negative_angle if _NEGATIVE_SHAP_MARKER in match[2] else default_angle
    ]


def _draft_email(writer: TextWriter, prompt: str) -> tuple[str | None, str | None]:
    try:
        email = writer(prompt)
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    return (
        (email, None)
        if isinstance(email, str) and email.strip()
        else (None, "the writer returned no text")
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]
