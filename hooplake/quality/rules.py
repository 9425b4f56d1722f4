"""Fixed validation rules for raw box score lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.numbers import parse_count
from hooplake.functions.text import blank_to_null
from hooplake.operators.columns import with_computed_column
from hooplake.plans.boxscore import ABSENCE_REASONS, COUNT_COLUMNS


def _build_violation_conditions(counts: Column) -> dict[str, Column]:
    """Map each rule to its violation condition. A null result, e.g. from an unparseable count, is not a violation."""
    fg, fga, fg3, fg3a, ft, fta, points = values = [
        counts[name] for name in COUNT_COLUMNS
    ]
    return {
        "bad_clock": F.isnull("MP") | ~F.col("MP").rlike(r"\A[0-9]+:[0-5][0-9]\z"),
        "bad_count": F.least(*(F.coalesce(value, F.lit(-1)) for value in values)) < 0,
        "made_over_attempted": (fg > fga) | (fg3 > fg3a) | (ft > fta),
        "no_name": F.isnull(blank_to_null("playerName"))
        | F.isnull(blank_to_null("teamName")),
        "points_mismatch": points != 2 * fg.cast("bigint") + fg3 + ft,
    }


def with_violation_reasons(boxscore: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the rules each raw line violates, empty if the line is valid.

    Lines for players who did not play have no stats to validate and always pass.
    """
    counts = F.struct(*(parse_count(F.col(name)).alias(name) for name in COUNT_COLUMNS))
    violations = F.concat_ws(
        ",",
        *(
            F.when(violated, rule)
            for rule, violated in _build_violation_conditions(F.col("_counts")).items()
        )
    )
    reasons = F.when(F.col("MP").isin(*ABSENCE_REASONS), "").otherwise(violations)
    return with_computed_column(
        with_computed_column(boxscore, "_counts", counts), "reasons", reasons
    ).drop("_counts")
