"""Column expressions for the text rules of costing data.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and
behaves the same on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the separators (\p{Z}, which holds the space, the
# no-break space and the em space) plus the control characters tab, line feed,
# vertical tab, form feed, carriage return and next line.
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# The narrower set used when tidying sheet labels and sheet names:
# space, tab, carriage return and line feed.
LABEL_SPACE_CHARS = " \t\r\n"

# Characters a spreadsheet cell may carry around a number: ASCII white space.
NUMBER_SPACE_CHARS = " \t\n\x0b\f\r"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# What is left of a cost after every character but digits and '.' is deleted
# must look like this to be read as a number.
DIGITS_AND_POINT_PATTERN = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# The three section markers a costing sheet carries in its first cell.
SECTION_MARKERS = (
    "Scheduled / Some Participants",
    "Scheduled / All Participants",
    "Unscheduled / Itemised Activities",
)
MARKER_SSP = "Scheduled / Some Participants"
MARKER_ALL = "Scheduled / All Participants"
MARKER_UA = "Unscheduled / Itemised Activities"

# Sheets whose rows are never moved elsewhere.
SHEET_SETUP = "Setup & Closedown"
SHEET_PHARMACY = "Pharmacy"
SHEET_UNSCHEDULED = "Unscheduled Activities"
PROTECTED_SHEETS = (SHEET_SETUP, SHEET_PHARMACY, SHEET_UNSCHEDULED)

# The three header cells that identify an activity table.
HEADER_SIGNATURE = ("Activity", "Activity Type", "Department")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, em spaces...) at both ends."""
    return F.regexp_replace(
        _col(c), rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", ""
    )


def label_trim(c: Column | str) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds at both ends."""
    return F.btrim(_col(c), F.lit(LABEL_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def decimal_or_null(c: Column | str) -> Column:
    """Read a cell as a double when its trimmed text is a plain decimal number.

    Currency signs, thousands separators, words such as ``TBC`` or ``n/a`` and
    anything else give null rather than an error.
    """
    t = F.btrim(_col(c), F.lit(NUMBER_SPACE_CHARS))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_cost(c: Column | str) -> Column:
    """Keep only ASCII digits and '.', then read the rest as a number.

    Signs, brackets, currency symbols, commas and exponent letters are lost,
    so '-50' and '(50)' give 50 and '1e+05' gives 105. An empty remainder, a
    lone point or two points give null.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(digits.rlike(DIGITS_AND_POINT_PATTERN), digits.try_cast("double"))


def visit_count(c: Column) -> Column:
    """A visit cell as a count: null or 'N/A' is 0, a number is itself, other text null.

    Most cells are empty, 0 or 1, so these are told without a pattern.
    """
    return F.when(c.isNull() | c.isin("N/A", "0"), F.lit(0.0)).when(c == "1", F.lit(1.0)).otherwise(decimal_or_null(c))


def visit_number(pos: Column) -> Column:
    """'VISIT - ' followed by the 1-based position padded to at least three digits."""
    digits = pos.cast("string")
    return F.concat(F.lit("VISIT - "), F.when(pos < 100, F.lpad(digits, 3, "0")).otherwise(digits))


def sanitise_name(c: Column) -> Column:
    """Turn a header cell into a syntactic column name.

    Null becomes 'NA.'. Otherwise every character other than a letter of any
    script, a digit, '.' or '_' becomes '.', and 'X' is put in front unless
    the result starts with a letter, or with a '.' not followed by a digit.
    """
    dotted = F.regexp_replace(c, r"[^\p{L}\p{Nd}._]", ".")
    keeps_start = dotted.rlike(r"^\p{L}") | (
        dotted.startswith(".") & ~dotted.rlike(r"^[.][0-9]")
    )
    named = F.when(keeps_start, dotted).otherwise(F.concat(F.lit("X"), dotted))
    return F.when(c.isNull(), F.lit("NA.")).otherwise(named)


def unique_names(clean: Column) -> Column:
    """Make sanitised names unique, left to right.

    A name equal to k earlier names gets the suffix '.k'. One left-to-right
    ``aggregate`` carries the names seen so far, so ``clean`` is evaluated
    once even when the optimizer inlines it.
    """
    start = F.struct(
        F.array().cast("array<string>").alias("seen"),
        F.array().cast("array<string>").alias("out"),
    )

    def step(acc: Column, name: Column) -> Column:
        k = F.size(F.filter(acc["seen"], lambda prev: prev == name))
        named = F.when(k > 0, F.concat(name, F.lit("."), k.cast("string"))).otherwise(name)
        return F.struct(
            F.array_append(acc["seen"], name).alias("seen"),
            F.array_append(acc["out"], named).alias("out"),
        )

    return F.aggregate(clean, start, step, lambda acc: acc["out"])


def cell(cells: Column, pos: Column | int) -> Column:
    """Cell ``pos`` (1-based) of a row, null past the end or for a null position."""
    p = F.lit(pos) if isinstance(pos, int) else pos
    return F.when(p >= 1, F.try_element_at(cells, p.cast("int")))
