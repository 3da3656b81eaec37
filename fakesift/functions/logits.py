"""Convert model logits to probabilities, classes and losses. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fakesift.schema import LABEL, quoted


def is_finite(column: str) -> Column:
    """Return false for null, NaN and infinity, and true otherwise."""
    return expr(f"coalesce(abs({quoted(column)}) < double('inf'), false)")


def probability(logit: str = "logit") -> Column:
    """Return the positive-class probability (sigmoid). Extreme logits saturate at 0 or 1 without raising."""
    return expr(f"1 / (1 + exp(-{quoted(logit)}))")


def threshold_class(logit: str = "logit") -> Column:
    """Return 1 if the positive class is more likely, else 0."""
    return expr(f"int({quoted(logit)} > 0)")


def rounded_class(logit: str = "logit") -> Column:
    """Round the raw logit half to even. The result can be any integer, or null if it does not fit in 64 bits."""
    value = quoted(logit)
    return expr(
        f"IF({value} >= -pow(2, 63) AND {value} < pow(2, 63), try_cast(rint({value}) AS bigint), NULL)"
    )


def margin(logit: str = "logit", label: str = LABEL) -> Column:
    """Return the logit signed by the label, so that a positive margin means a correct prediction."""
    return expr(_margin_sql(logit, label))


def log_loss(logit: str = "logit", label: str = LABEL) -> Column:
    """Compute binary cross-entropy in nats, in a stable form that avoids overflow and preserves tiny losses."""
    neg_margin = f"-{_margin_sql(logit, label)}"
    return expr(
        f"IF({neg_margin} <= 0, 0, {neg_margin}) + log1p(exp(-abs({quoted(logit)})))"
    )


def _margin_sql(logit: str, label: str) -> str:
    return f"((2 * {quoted(label)} - 1) * {quoted(logit)})"
