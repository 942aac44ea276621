"""Reference implementations of the column functions, as DuckDB SQL expressions.

Each package's ``expected_sql`` module defines the expected results of its queries in single-node
SQL that shares no code with the Spark plans. The tests compare the two.
"""

from __future__ import annotations

_SHORT_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_LONG_MONTHS = (
    "january february march april may june july august september october november december"
).split()


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DECIMAL(18,4)), NULL)"


def parse_period(label: str) -> str:
    name = f"{label}[:-6]"
    is_known_month = (
        f"(lower({name}) IN {(*_SHORT_MONTHS, *_LONG_MONTHS)} OR {name} = 'Feburary')"
    )
    matches_format = f"regexp_full_match({label}, '[A-Za-z]+[.-][1-9][0-9]{{3}}')"
    month = f"list_position({_SHORT_MONTHS}, lower({label}[:3]))"
    return f"if({matches_format} AND {is_known_month}, make_date(TRY_CAST({label}[-4:] AS INT), {month}, 1), NULL)"


def quarter_label(date_expr: str) -> str:
    return f"('Q' || quarter({date_expr}) || year({date_expr}))"


def truncate_to_quarter(date_expr: str) -> str:
    return f"CAST(date_trunc('quarter', {date_expr}) AS DATE)"


def quarter_start(label: str) -> str:
    start = f"make_date(TRY_CAST({label}[3:] AS INT), 3 * TRY_CAST({label}[2] AS INT) - 2, 1)"
    return f"if(regexp_full_match({label}, 'Q[1-4][1-9][0-9]{{3}}'), {start}, NULL)"


def effective_date(text: str) -> str:
    month, day, year = (
        f"TRY_CAST(split_part({text}, '/', {part}) AS INT)" for part in (1, 2, 3)
    )
    full_year = f"{year} + CASE WHEN {year} < 70 THEN 2000 WHEN {year} < 100 THEN 1900 ELSE 0 END"
    pattern = "[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[1-9][0-9]{3})"
    parsed_date = f"TRY_CAST(({full_year}) || '-' || {month} || '-' || {day} AS DATE)"
    return f"if(regexp_full_match({text}, '{pattern}'), {parsed_date}, NULL)"


def divide_half_up(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build SQL for the exact quotient, rounded half away from zero, using integer arithmetic."""
    numerator, denominator = (
        f"CAST(CAST({value} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
        for value in (dividend, f"nullif({divisor}, 0)")
    )
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // (2 * abs({denominator}))"
    unscaled = f"CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL(38,0))"
    return (
        f"TRY_CAST({unscaled} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"
    )


def ratio(dividend: str, divisor: str) -> str:
    return divide_half_up(dividend, divisor, 10, 4)


def percent_change(current: str, previous: str) -> str:
    return ratio(f"100 * (CAST({current} AS DECIMAL(30,4)) - {previous})", previous)


def mean(values: str, precision: int, scale: int) -> str:
    return divide_half_up(f"sum({values})", f"count({values})", precision, scale)


def median(prices: str) -> str:
    sorted_prices = f"(list({prices} ORDER BY {prices}) FILTER ({prices} IS NOT NULL))"
    lower, upper = (
        f"{sorted_prices}[(count({prices}) + {offset}) // 2]" for offset in (1, 2)
    )
    return f"CAST((CAST({lower} AS DECIMAL(30,4)) + {upper}) * 0.5 AS DECIMAL(19,5))"


def round_decimal(value: str, scale: int) -> str:
    return f"TRY_CAST(round(CAST({value} AS DECIMAL(30,8)), {scale}) AS DECIMAL(18,{scale}))"


def format_price(price: str) -> str:
    return f"coalesce(CAST({round_decimal(price, 2)} AS VARCHAR), 'NA')"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"
