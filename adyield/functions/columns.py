"""Column expressions for the job-ad jobs.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
the JVM, inside whole-stage code generation, and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing or unparsable model inputs are replaced by this value before fitting.
FILL_VALUE = 99999.0
# Costs are stored in 1/10,000 of a currency unit.
COST_SCALE = 10000.0
# Separator between the items of a distinct list.
LIST_SEPARATOR = ", "
# The billing model whose events carry a cost per application.
BILLED_MEDIUM = "CPA"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_kept_cpa_event(jobid="jobid", medium="medium", billed: str = BILLED_MEDIUM) -> Column:
    """Events the rollup keeps: a non-empty ad id and exactly the billed medium.

    A NULL in either column makes the predicate NULL, which a filter drops.
    """
    j = _col(jobid)
    return j.isNotNull() & (j != F.lit("")) & (_col(medium) == F.lit(billed))


def billable_cost(cost="bestcost", applications="applicationspaid") -> Column:
    """0 when the event has no paid application, else its cost.

    A NULL application count leaves the condition NULL, so the cost is kept.
    """
    return F.when(_col(applications) == 0, F.lit(0).cast("bigint")).otherwise(_col(cost))


def epoch_micros(ts="timestamp") -> Column:
    """Microseconds since 1970-01-01 UTC; also accepts timestamps without zone."""
    return F.unix_micros(_col(ts).cast("timestamp"))


MICROS_PER_DAY = 86400 * 1_000_000


def utc_day(ts="timestamp") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts="timestamp") -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def distinct_sorted(c) -> Column:
    """Aggregate: the distinct non-NULL values, sorted by code point."""
    return F.sort_array(F.collect_set(_col(c)))


def join_list(arr) -> Column:
    """Joins a list with ', '; an empty list gives ''."""
    return F.array_join(_col(arr), LIST_SEPARATOR)


def ratio(numerator, denominator) -> Column:
    """Floating division that is NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def cost_per_application(cost_sum, applications_sum, scale: float = COST_SCALE) -> Column:
    """Ratio of sums: total cost / total applications / scale."""
    return ratio(cost_sum, applications_sum) / F.lit(scale)


def to_double(c) -> Column:
    """Text to double; text that is not a number becomes NULL in any ANSI mode."""
    return F.when(parses_as_number(c), F.trim(_col(c)).try_cast("double"))


def finite(c) -> Column:
    """The number, or NULL for NaN and infinities."""
    x = _col(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def fill_missing(c, value: float = FILL_VALUE) -> Column:
    """Replaces NULL and NaN by ``value``."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(value)).otherwise(x)


def onet_detail(c="onetcode") -> Column:
    """Occupation code text before its first '.', hyphens removed: '15-1132.00' -> '151132'."""
    return F.regexp_replace(F.get(F.split(_col(c), r"\."), 0), "-", "")


def _prefix_number(c, pattern: str) -> Column:
    head = F.regexp_replace(F.get(F.split(_col(c), pattern), 0), "-", "")
    return fill_missing(to_double(F.trim(head)))


def onet_major(c="onetcode") -> Column:
    """Text before the first four digits and a '.', hyphens removed, as a number.

    '15-1132.00' -> 15.0; '15-1132' -> 151132.0; anything else -> 99999.0.
    """
    return _prefix_number(c, r"\d\d\d\d\.")


def onet_prefix(c="onetcode") -> Column:
    """Text before the first digit that has any character after it, as a number.

    Well-formed codes give an empty prefix and therefore 99999.0.
    """
    return _prefix_number(c, r"\d.")


def major_group(c="onetcode") -> Column:
    """The two leading digits of a code shaped 'NN-...', else NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^[0-9][0-9]-"), F.substring(x, 1, 2))


def clamp_count(prediction) -> Column:
    """Rounds half away from zero, then maps results at or below 0 to 0.

    NULL stays NULL and NaN stays NaN.
    """
    r = F.round(_col(prediction))
    return F.when(r <= 0, F.lit(0.0)).otherwise(r)


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SPECIAL = r"^[+-]?(nan|inf|infinity)\z"
_NAN = r"^[+-]?nan$"


def parses_as_number(c) -> Column:
    """True when trimmed text is a decimal number, optionally with exponent, or NaN/Inf."""
    t = F.trim(_col(c))
    return t.rlike(_NUMBER) | F.lower(t).rlike(_SPECIAL)


def parses_as_nan(c) -> Column:
    return F.lower(F.trim(_col(c))).rlike(_NAN)


def bucket_hash(seed, *cols) -> Column:
    """Stable 32-bit hash of a seed and key columns, independent of partitioning.

    NULL and '' hash differently. It equals
    ``('0x' || substr(md5(k), 1, 8))::bigint`` in DuckDB for the same key text.
    """
    parts = [F.lit(str(seed))] + [
        F.coalesce(F.concat(F.lit("="), _col(c)), F.lit("~")) for c in cols
    ]
    key = F.concat_ws("|", *parts)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
