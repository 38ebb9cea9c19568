"""Text rules: header-name normalisation, branches, keyword categories, identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_header(name: Column) -> Column:
    """Export header to a column name.

    Lower-case, drop ``º``, turn space, brackets, ``/`` and ``-`` into ``_``,
    collapse runs of ``_`` and trim them from both ends.
    """
    c = F.lower(F.trim(name))
    c = F.regexp_replace(c, "º", "")
    c = F.regexp_replace(c, r"[ ()\[\]/\-]", "_")
    c = F.regexp_replace(c, "_+", "_")
    return F.regexp_replace(c, "^_|_$", "")


def branch_name(ref: Column, pr_head_ref: Column) -> Column:
    """Non-empty ``ref`` with every ``refs/heads/`` removed when it starts so; else the PR head ref."""
    stripped = F.when(ref.startswith("refs/heads/"), F.replace(ref, F.lit("refs/heads/"), F.lit(""))).otherwise(ref)
    return F.coalesce(F.when(ref != "", stripped), pr_head_ref)


# Branch categories, checked in order as case-insensitive substrings.
BRANCH_RULES = [("feat", "feature"), ("fix", "fix"), ("chore", "chore")]


def categorize_by_keywords(value: Column, rules=BRANCH_RULES, default: str = "other") -> Column:
    """First rule whose keyword occurs in the lower-cased text; ``default`` otherwise and for null."""
    lowered = F.lower(value)
    out = None
    for keyword, label in rules:
        cond = F.coalesce(lowered.contains(keyword), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def last_dotted_part(value: Column) -> Column:
    """App name from a bundle id: the text after the last dot."""
    return F.substring_index(value, ".", -1)


def split_owner_repo(value: Column) -> Column:
    """``owner/repo`` split at the first slash into a two-element array."""
    return F.split(value, "/", 2)


def csv_cells(line: Column) -> Column:
    """Cells of one CSV line; a quoted cell may hold commas and doubled quotation marks."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*(?:""[^"]*)*"|[^,]*)'), 1)
    plain = F.transform(
        cells,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) > 1),
            F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )
    return F.when(line.contains('"'), plain).otherwise(F.split(line, ","))
