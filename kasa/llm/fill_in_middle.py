"""Fill-in-the-middle training texts: a text cut in three and put in new order.

A text is cut between lines.  Their number is counted first; one regular
expression made for the row then repeats the pattern of a line as often as each
part has lines, and captures prefix, middle and suffix in a single match.  The
counted groups are possessive, so the match never steps back and needs no stack
that grows with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kasa.llm.tables import documents

LINE = r"[^\n]*+\n|[^\n]++"
#: Marks before prefix, suffix and middle.  A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = "<[PSM]>"
_ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _drawn(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that follow from the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as ``_row``, with its new text ``output``.

    ``percent`` of the texts are cut, ``suffix_first`` percent of these put the
    suffix first (``form`` spm), the others the prefix (psm).  ``n`` is the
    number of lines; prefix_chars and middle_chars are lengths in code points.
    A null text counts as empty.  Empty texts and texts that hold a mark keep
    their text (``form`` plain, lengths null).  The cuts depend on the id and
    the number of lines only, so repeated rows get equal results; a row without
    an id is cut as if its id were empty.
    """
    h1, h2, h3, h4 = _drawn("doc_id", seed)
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(_MARK) | (h3 % 100 >= percent)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), text.alias("_text"),
                       F.regexp_count(text, F.lit(LINE)).cast("long").alias("n"), h1.alias("_h1"), h2.alias("_h2"),
                       F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    x, y = F.col("_h1") % (F.col("n") + 1), F.col("_h2") % (F.col("n") + 1)
    first, last = F.least(x, y), F.greatest(x, y)
    pattern = F.concat(F.lit(rf"\A((?:{LINE}){{"), first, F.lit(rf"}}+)((?:{LINE}){{"), last - first,
                       F.lit(r"}+)([\s\S]*+)\z"))
    order = F.when(F.col("form") == "spm", _ORDERS["spm"]).otherwise(_ORDERS["psm"])
    output = F.when(F.col("form") == "plain", F.col("_text")).otherwise(F.regexp_replace("_text", pattern, order))
    parts = F.when(F.col("form") != "plain", F.split("output", _MARK))
    prefix = F.when(F.col("form") == "spm", parts[2]).otherwise(parts[1])
    return rows.select("_row", "n", "form", output.alias("output")).select(
        "*", F.length(prefix).cast("long").alias("prefix_chars"), F.length(parts[3]).cast("long").alias("middle_chars"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text before it was cut, from the new text and its form alone."""
    parts = F.split(output, _MARK)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def transform_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and digests of every document's fill-in-the-middle text."""
    made = fill_in_middle(documents(spark, root, "doc_id", "text"))
    return made.select("_row.doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))


FILL_IN_MIDDLE_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(text, '') AS text, sha256('7:' || doc_id) AS h FROM documents),
u AS (SELECT *, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines,
             [CAST('0x' || h[8 * k + 1:8 * k + 8] AS BIGINT) FOR k IN range(4)] AS d FROM t),
c AS (SELECT *, len(lines) AS n, least(d[1] % (len(lines) + 1), d[2] % (len(lines) + 1)) AS a,
             greatest(d[1] % (len(lines) + 1), d[2] % (len(lines) + 1)) AS b,
             CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') THEN 'plain'
                  WHEN d[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form FROM u),
p AS (SELECT *, array_to_string(lines[1:a], '') AS prefix, array_to_string(lines[a + 1:b], '') AS middle,
             array_to_string(lines[b + 1:], '') AS suffix FROM c)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM p
"""
