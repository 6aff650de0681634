"""Column expressions that build and render text.

All of these run inside the JVM (no Python UDF), so they stay within
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A loyalty member id: ``c_`` and five decimal digits, unanchored and
# case-sensitive; ``(?U)`` makes ``\d`` match any Unicode decimal digit.
CUSTOMER_ID_PATTERN = r"(?U)c_\d{5}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def product_description(
    brand: Column | str = "brand",
    subcategory: Column | str = "subcategory",
    category: Column | str = "category",
    price: Column | str = "price",
) -> Column:
    """Sentence embedded for a product.

    ``<brand> <subcategory> <category>. Category: <category>. Subcategory:
    <subcategory>. Brand: <brand>. Price: $<price>`` where the first part
    skips NULL fields with their space, a NULL labelled field leaves its label
    alone, and the price shows two decimals with thousands separators.
    """
    b, s, c, p = _c(brand), _c(subcategory), _c(category), _c(price)

    def labelled(label: str, value: Column) -> Column:
        return F.when(value.isNull(), F.lit(label)).otherwise(F.concat(F.lit(label + " "), value))

    head = F.concat_ws(" ", b, s, c)
    price_text = F.concat(F.lit("Price: $"), F.coalesce(F.format_number(p, 2), F.lit("")))
    return F.concat_ws(
        ". ",
        head,
        labelled("Category:", c),
        labelled("Subcategory:", s),
        labelled("Brand:", b),
        price_text,
    )


def last_message_text(messages: Column | str = "messages") -> Column:
    """Content of the last message whatever its role; ``""`` when missing."""
    last = F.try_element_at(_c(messages), F.lit(-1))
    return F.coalesce(last.getField("content"), F.lit(""))


def extract_customer_id(text: Column | str, pattern: str = CUSTOMER_ID_PATTERN) -> Column:
    """First member id mentioned in ``text`` (left to right), else NULL."""
    found = F.regexp_substr(_c(text), F.lit(pattern))
    return F.when(found != "", found)


def py_float(value: Column | str) -> Column:
    """Render a double as the shortest decimal that reads back equal.

    At least one digit follows the point (``59.5``, ``20.0``), matching how
    Python prints a float in plain notation.  NULL renders as ``None``.
    """
    v = _c(value).cast("double")
    candidates = [F.format_string(f"%.{p}f", v) for p in range(1, 18)]
    shortest = F.coalesce(*[F.when(c.try_cast("double") == v, c) for c in candidates])
    return (
        F.when(v.isNull(), F.lit("None"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == float("inf"), F.lit("inf"))
        .when(v == float("-inf"), F.lit("-inf"))
        .otherwise(F.coalesce(shortest, v.cast("string")))
    )


def fixed_decimals(value: Column | str, digits: int) -> Column:
    """Round correctly to ``digits`` decimals, with no thousands separator."""
    v = _c(value)
    return F.when(v.isNull(), F.lit("None")).otherwise(F.regexp_replace(F.format_number(v, digits), ",", ""))


def or_none(value: Column | str) -> Column:
    """Text of a value, ``None`` when it is NULL."""
    return F.coalesce(_c(value).cast("string"), F.lit("None"))
