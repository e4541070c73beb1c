"""Pieces of DuckDB SQL shared by the independent check statements.

DuckDB divides decimals as doubles, so the checks round in integers: an
amount becomes whole cents and ``half_up(n, d)`` is the integer nearest to
n / d with halves away from zero.
"""

AS_OF = "DATE '2024-06-30'"


def cents(expr: str) -> str:
    """A decimal amount with two places as a whole number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def half_up_int(num: str, den: str) -> str:
    """The integer nearest to num / den, halves away from zero; NULL for den 0."""
    return (f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) "
            f"// nullif(2 * abs({den}), 0)))")


def half_up(num: str, den: str) -> str:
    """round(num / den) half away from zero, divided by 100, as DOUBLE."""
    return f"({half_up_int(num, den)} / 100.0)"


def money(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE)"


def mean_money(total: str, count: str) -> str:
    return half_up(cents(total), f"CAST({count} AS HUGEINT)")


def percent_money(part: str, whole: str) -> str:
    return half_up(f"{cents(part)} * 10000", cents(whole))


def fraction_money(part: str, whole: str) -> str:
    return half_up(f"{cents(part)} * 100", cents(whole))


def fraction_count(part: str, whole: str) -> str:
    return half_up(f"CAST({part} AS HUGEINT) * 100", f"CAST({whole} AS HUGEINT)")


def percent_count(part: str, whole: str) -> str:
    return half_up(f"CAST({part} AS HUGEINT) * 10000", f"CAST({whole} AS HUGEINT)")


def is_admission(col: str = "description") -> str:
    return f"(lower({col}) LIKE '%admission%')"


def age(birth: str = "birthdate", death: str = "deathdate") -> str:
    return f"(year(coalesce({death}, {AS_OF})) - year({birth}))"


def band(a: str) -> str:
    return (f"CASE WHEN {a} < 21 THEN 'BELOW 21' "
            f"WHEN {a} BETWEEN 21 AND 30 THEN '21-30' "
            f"WHEN {a} BETWEEN 31 AND 40 THEN '31-40' "
            f"WHEN {a} BETWEEN 41 AND 50 THEN '41-50' "
            f"WHEN {a} BETWEEN 51 AND 60 THEN '51-60' "
            f"WHEN {a} BETWEEN 61 AND 70 THEN '61-70' "
            f"WHEN {a} BETWEEN 71 AND 80 THEN '71-80' "
            f"WHEN {a} BETWEEN 81 AND 90 THEN '81-90' "
            f"ELSE 'ABOVE 90' END")


def hours(start: str = "start", stop: str = "stop") -> str:
    """Whole hours from start to stop truncated toward zero."""
    return f"CAST(trunc((epoch_us({stop}) - epoch_us({start})) / 3600000000.0) AS BIGINT)"
