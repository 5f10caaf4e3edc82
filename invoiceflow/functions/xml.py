"""The root element of an XML text, read from its tags.

Spaces, comments and processing instructions may stand before and after the
root; nothing else may.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AROUND = r"(?:\s|<\?.*?\?>|<!--.*?-->)++"
_ROOT_TAG = r"(?s)^<([A-Za-z_][^\s/>]*)([^>]*)>"
_XMLNS = r"""\sxmlns\s*=\s*["']([^"']*)["']"""


def root_onwards(xml: Column) -> Column:
    """The text from the root's start tag on."""
    # Most texts start with the root; only others are worth a pattern over the whole text.
    at_once = xml.startswith("<") & ~F.substring(xml, 2, 1).isin("?", "!")
    return F.when(at_once, xml).otherwise(F.regexp_replace(xml, f"(?s)^{_AROUND}", ""))


def _root_tag(body: Column) -> Column:
    """The root's start tag, cut out before any pattern reads it; '' when there is none."""
    return F.when(body.contains(">"), F.concat(F.substring_index(body, ">", 1), F.lit(">"))).when(body.isNotNull(), F.lit(""))


def default_namespace(xml: Column) -> Column:
    """Default namespace declared on the root's start tag; NULL when there is none."""
    ns = F.regexp_extract(F.regexp_extract(_root_tag(root_onwards(xml)), _ROOT_TAG, 2), _XMLNS, 1)
    return F.when(ns != "", ns)


def root_name_and_namespace(xml: Column) -> tuple[Column, Column]:
    """Local name of the root ('' when there is no start tag) and the namespace that the root itself is in."""
    tag = _root_tag(root_onwards(xml))
    qname, attrs = F.regexp_extract(tag, _ROOT_TAG, 1), F.regexp_extract(tag, _ROOT_TAG, 2)
    prefixed = qname.contains(":")
    pattern = F.concat(F.lit(r"\sxmlns:"), F.substring_index(qname, ":", 1), F.lit(r"""\s*=\s*["']([^"']*)["']"""))
    ns = F.when(prefixed, F.coalesce(F.get(F.regexp_extract_all(attrs, pattern, F.lit(1)), 0), F.lit(""))).otherwise(
        F.regexp_extract(attrs, _XMLNS, 1))
    return F.substring_index(qname, ":", -1), F.when(ns != "", ns)


def ends_with_root(xml: Column) -> Column:
    """True when nothing but comments, instructions and spaces follows the root."""
    body = root_onwards(xml)
    tag = _root_tag(body)
    closing = F.concat(F.lit("</"), F.regexp_extract(tag, _ROOT_TAG, 1), F.lit(">"))
    end = F.regexp_replace(F.regexp_replace(body, f"(?s){_AROUND}$", ""), r"\s++>$", ">")
    slowly = end.endswith(closing) | (F.regexp_extract(tag, _ROOT_TAG, 2).endswith("/") & (F.regexp_replace(end, _ROOT_TAG, "") == ""))
    return F.when(F.rtrim(body, F.lit(" \t\r\n")).endswith(closing), F.lit(True)).otherwise(slowly)
