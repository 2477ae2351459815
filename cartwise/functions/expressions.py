"""Shared column expressions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.schemas import EMBEDDING_DIM


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """``n / d``, or 0.0 when the denominator is null, zero or negative."""
    n, d = col_(numerator), col_(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def clamp(x: Column | str, lo: float, hi: float) -> Column:
    """Bound ``x`` to ``[lo, hi]``; ``x`` must already be non-null."""
    return F.least(F.greatest(col_(x), F.lit(lo)), F.lit(hi))


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double half to even on its exact binary value, like Python's ``round``.

    Spark's ``round`` and ``bround`` work on the decimal text of the double, so
    values such as 47.4905 round differently. ``format_number`` with a plain
    pattern formats through ``DecimalFormat`` (HALF_EVEN on the exact value).
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    c = col_(x)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.call_function("format_number", c, F.lit(pattern)).cast("double"))


def normalize_token(s: Column | str) -> Column:
    """Strip leading and trailing Unicode white space and lowercase."""
    stripped = F.regexp_replace(col_(s), r"(?U)^\s+|\s+$", "")
    return F.lower(stripped)


def display_label(group: Column | str) -> Column:
    """``margin_boost`` becomes ``Margin Boost``."""
    return F.initcap(F.translate(col_(group), "_", " "))


def is_usable_vector(v: Column | str, require_nonzero: bool = True) -> Column:
    """Not null, exactly 64 values, and (optionally) not all zero.

    A null element also disqualifies the vector, since no distance can use it.
    """
    c = col_(v)
    cond = c.isNotNull() & (F.size(c) == EMBEDDING_DIM) & ~F.exists(c, lambda x: x.isNull())
    if require_nonzero:
        cond = cond & F.exists(c, lambda x: x != 0)
    return F.coalesce(cond, F.lit(False))


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product in double, summed left to right."""
    products = F.zip_with(col_(a), col_(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    squares = F.transform(col_(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """``1 - dot(a, b) / (|a| |b|)`` in double."""
    return F.lit(1.0) - dot(a, b) / (norm(a) * norm(b))


def idcg_at_k(n_relevant: Column | str, k: int) -> Column:
    """Ideal DCG with binary gain over ``min(n_relevant, k)`` ranks."""
    top = F.least(col_(n_relevant).cast("int"), F.lit(k))
    return F.when(top <= 0, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), top), F.lit(0.0),
                    lambda acc, i: acc + F.lit(1.0) / F.log2(i.cast("double") + 1.0)))


def rank_discount(rank: Column | str) -> Column:
    """Binary-gain DCG term of a hit at 1-based ``rank``."""
    return F.lit(1.0) / F.log2(col_(rank).cast("double") + 1.0)


def vector_to_json(v: Column | str) -> Column:
    return F.to_json(col_(v))


def vector_from_json(s: Column | str) -> Column:
    return F.from_json(col_(s), "array<float>")
