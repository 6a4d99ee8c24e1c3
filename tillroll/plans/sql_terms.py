"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

NET_AMOUNT = "(total_amount * (1 - discount_pct / 100))"
LINE_REVENUE = "(quantity * unit_price)"
ORDER_MONTH = "strftime(order_date, '%Y-%m')"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def to_double(text: str) -> str:
    numeric_pattern = rf"(?i)^{_WHITESPACE_PATTERN}([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?{_WHITESPACE_PATTERN}$"
    non_finite_pattern = (
        rf"(?i)^{_WHITESPACE_PATTERN}([+-]?inf(?:inity)?|nan){_WHITESPACE_PATTERN}$"
    )
    return (
        f"try_cast(regexp_extract({text}, '{numeric_pattern}', 1)"
        f" || regexp_extract({text}, '{non_finite_pattern}', 1) AS DOUBLE)"
    )


def to_integer(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^{_WHITESPACE_PATTERN}([+-]?\d+){_WHITESPACE_PATTERN}$', 1) AS INTEGER)"


def cast_fails(text: str, cast_fn=to_double) -> str:
    """Build a predicate that is true when a non-blank string fails the numeric cast."""
    return f"(coalesce(trim({text}, ' '), '') <> '' AND {cast_fn(text)} IS NULL)"


def to_date(text: str) -> str:
    return rf"""CASE
        WHEN {text} LIKE '0000-%' OR {text} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({text}, '%d/%m/%Y')
    END::DATE"""


def finite_or_null(amount: str) -> str:
    return f"CASE WHEN isfinite({amount}) THEN {amount} END"


def millionths(amount: str) -> str:
    """Convert an amount to integer millionths, or null if it is not finite."""
    return f"try_cast(round({amount} * 1e6) AS HUGEINT)"


def exact_sum(amount: str, over_clause: str = "") -> str:
    """Sum amounts exactly after rounding to six decimals. NaN and infinities propagate."""
    return (
        f"coalesce(sum(CASE WHEN NOT isfinite({amount}) THEN {amount} END) {over_clause},"
        f" (sum({millionths(amount)}) {over_clause})::DOUBLE / 1e6)"
    )


def exact_difference(left: str, right: str) -> str:
    fixed_point_diff = f"({millionths(left)} - {millionths(right)})::DOUBLE / 1e6"
    return f"coalesce({fixed_point_diff}, {left} - {right})"
