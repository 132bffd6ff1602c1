"""Column functions for Han place names and raw ledger cells.

Every function maps ``Column -> Column`` and is a built-in Spark expression, so it runs
inside whole-stage code generation. The patterns below are the exact rules the ledgers
are cleaned and matched with; ``\\u4e00-\\u9fa5`` is the basic CJK Unified Ideographs
block that place names are reduced to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heading rows: a municipality named anywhere, or a name ending in 省 (province) or
# 自治区 (autonomous region). The layout-A variant predates 重庆 as a municipality.
HEADING_A = "上海|北京|天津|省$|自治区$"
HEADING = "上海|北京|天津|重庆|省$|自治区$"
# Everything outside the basic Han block.
NON_HAN = "[^\u4e00-\u9fa5]"
# Prefecture at the start of a name: two or more Han characters, then one of
# 市 地 区 州 盟 (parentheses are part of the class, as in the original rule).
PREFECTURE = "^[\u4e00-\u9fa5]{2,}[市(地区)州盟]"
# Trailing subtotal, total or grand total.
TOTAL_SUFFIX = "(小计|合计|总计)$"
# Layout-A provincial blocks: a filled city ending in 县级 (county level) or 盟市.
PROV_BLOCK = "(县级)$|(盟市)$"
# Layout-A city-level names end in 计 (a total) or 级 (a level).
SUMMARY_A = "计$|级$"
# Layout-D summary lines: own level, total, subtotal, grand total.
SUMMARY_D = "本级|[总合小]计"
# Municipalities directly under the central government.
MUNI_A = "北京|上海|天津"
MUNI = "北京|上海|天津|重庆"
MUNICIPAL_PREFIXES_A = ["北京", "上海", "天津"]
# One trailing unit character: city, county or district.
UNIT_SUFFIX = "[市县区]$"
AUTONOMOUS = "自治县$"
BANNER = "旗$"
# A clean integer cell.
CLEAN_INT = "^-?[0-9]+\\z"
# A plain decimal number, without the type letters that a cast would accept.
NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
# Leading and trailing white space.
EDGE_SPACE = "^\\s+|\\s+$"


def keep_han(c: Column) -> Column:
    """Delete every character outside U+4E00..U+9FA5; may leave ''; null stays null."""
    return F.regexp_replace(c, NON_HAN, "")


def strip_total_suffix(c: Column) -> Column:
    """Remove a trailing 小计, 合计 or 总计."""
    return F.regexp_replace(c, TOTAL_SUFFIX, "")


def strip_unit_suffix(c: Column) -> Column:
    """The name stem: one trailing 市, 县 or 区 removed, so 东湖县 and 东湖区 agree."""
    return F.regexp_replace(c, UNIT_SUFFIX, "")


def extract_prefecture(c: Column) -> Column:
    """Longest prefix of three or more characters ending in 市 地 区 州 or 盟; null if none."""
    return F.nullif(F.regexp_extract(c, PREFECTURE, 0), F.lit(""))


def name_prefix(c: Column, n: int = 2) -> Column:
    """The first ``n`` characters, used as a loose blocking key."""
    return F.substring(c, 1, n)


def trim_space(c: Column) -> Column:
    """Trim ASCII white space on both sides."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def parse_integer(c: Column) -> Column:
    """Integer value of a cell trimmed of white space when it is a number with no
    fractional part ('4', ' 4 ', '4.0' give 4); null for anything else."""
    text = trim_space(c)
    d = F.when(text.rlike(NUMBER), text.try_cast("double"))
    whole = d.try_cast("int")
    # Most cells are clean and need no trimming.
    return F.when(c.rlike(CLEAN_INT), c.try_cast("int")).when(whole == d, whole)


def blank_to_null(c: Column) -> Column:
    """Trim white space; an empty result becomes null."""
    t = trim_space(c)
    return F.when(t != "", t)
