"""The canonical answer code and numeric reading of codes.

Answer cells carry a number (``num_code``) or a text (``str_code``). Every join
key between cells, value labels and crosswalks is the *canonical code*: the text
unchanged, or the number written the way a person writes it: whole numbers with
no decimal point or exponent (``3``, ``-1``, ``10000000``) and other numbers in
their shortest round-trip decimal form (``2.5``). NaN and null give null. Without
it ``1.0`` would be written ``"1.0"`` by a plain cast and miss the label ``"1"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's exponent notation for doubles, e.g. 5.12E-4: sign, lead digit, fraction, exponent.
_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into null."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def number_text(c: str | Column) -> Column:
    """Shortest decimal text of a double, whole numbers without a decimal point.

    Spark writes doubles in Java notation (``5.12E-4``, ``1.23456785E7``); this
    rewrites exponents to plain decimals for magnitudes from 1e-4 up to 1e16 and
    to the ``1e-05`` form below that.
    """
    x = _col(c)
    java = x.cast("string")
    is_whole = F.rint(x) == x
    # Most answer codes are small whole numbers: a plain integer cast serves them. The long rules for
    # the rest stand in a function of their own, without which the code for each cell is too long to be compiled.
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(is_whole & (F.abs(x) < F.lit(1e18)), x.cast("bigint").cast("string"))
        .when(~java.contains("E") & ~is_whole, java)
        .otherwise(F.get(F.transform(F.array(x), _rare_number_text), F.lit(0)))
    )


def _rare_number_text(x: Column) -> Column:
    """The text of infinite numbers, of huge whole ones and of those that Java writes with an exponent."""
    java = x.cast("string")
    sign = F.regexp_extract(java, _SCI, 1)
    lead = F.regexp_extract(java, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(java, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(java, _SCI, 4).try_cast("int")
    digits = F.concat(lead, frac)
    below_one = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    above_one = F.concat(
        sign,
        F.substr(digits, F.lit(1), exp + 1),
        F.lit("."),
        F.substr(digits, exp + 2, F.length(digits)),
    )
    scientific = F.concat(
        sign,
        lead,
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    huge_whole = x.try_cast("decimal(38,0)").cast("string")
    return (
        F.when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when((F.rint(x) == x) & huge_whole.isNotNull(), huge_whole)
        .when(~java.contains("E"), java)
        .when((exp >= -4) & (exp < 0), below_one)
        .when((exp >= 0) & (exp < 16), above_one)
        .otherwise(scientific)
    )


def canonical_code(num_code: str | Column = "num_code", str_code: str | Column = "str_code") -> Column:
    """The canonical code of a cell: ``str_code`` if set, else the number as text."""
    return F.coalesce(_col(str_code), number_text(num_code))


# A plain decimal number with optional sign, fraction and exponent, white space around.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def code_number(code: str | Column) -> Column:
    """The number a code text denotes, or null when it does not read as a number.

    Only plain decimal texts count (``' 3'``, ``2.5``, ``-1``, ``1e-05``); words such
    as ``NA``, ``NaN`` or ``inf`` and suffixed forms such as ``1d`` give null.
    """
    c = _col(code)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def level_order(code: str | Column) -> list[Column]:
    """Sort keys for the levels of one variable.

    Numeric codes first by value, then other codes in binary text order, then the
    null level last.
    """
    c = _col(code)
    num = code_number(c)
    rank = F.when(num.isNotNull(), F.lit(0)).when(c.isNotNull(), F.lit(1)).otherwise(F.lit(2))
    return [rank.asc(), num.asc(), c.asc()]


def named(name: str) -> Column:
    """A column by its exact name; a dot in it does not reach into a struct."""
    return F.col("`" + name.replace("`", "``") + "`")
