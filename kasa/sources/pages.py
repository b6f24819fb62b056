"""Archived price pages and the extraction of quotes from their HTML.

Two page layouts exist:

* ``yearly_table``: one page per instrument and year; every ``div`` whose
  class has the token ``row`` is a table row with a date cell (first ``p``
  with class token ``date``) and a buying-price cell (first ``p`` whose class
  is exactly ``price buy``).  A row whose date text is exactly ``TARİH`` is
  the header.
* ``daily_list``: one page per instrument and day; the buying price is the
  text of the first ``li`` whose ``title`` equals the instrument's
  ``item_title``.

Markup cannot be parsed with regular expressions (cells nest tags and
entities), so the one per-page step, turning HTML into cell text, runs in
Python's standard ``html.parser`` inside ``mapInArrow``: Spark partitions the
pages and Arrow moves them in batches.  Everything else (usability, header
rows, cleaning, casting, choosing the newest fetch) is native Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasa.functions.dates import parse_ymd
from kasa.functions.text import normalize_price_text, parse_price, reorder_date_text, trim_blanks

# Date text of the header row of a yearly table (capital dotted I, U+0130).
HEADER_DATE_TEXT = "TARİH"
# Layout names used in the instruments table.
YEARLY = "yearly_table"
DAILY = "daily_list"

# The parsers below run on executors; shipping them by value means executors
# need only the standard library, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "page_id bigint, row_no int, date_text string, price_text string"
ITEM_SCHEMA = "page_id bigint, price_text string"


def is_usable(pages: DataFrame = None) -> Column:
    """A fetch is usable when it returned 200 and its trimmed body ends with
    ``</html>`` (which also rules out NULL, empty and truncated bodies)."""
    return (F.col("http_status") == 200) & F.coalesce(
        F.col("html").rlike(r"</html>\s*\z"), F.lit(False))


def failure_reason_generic() -> Column:
    """First reason a fetch is unusable, NULL when usable."""
    body = trim_blanks(F.col("html"))
    return (F.when(F.col("http_status") != 200, F.lit("http_status"))
            .when(F.col("html").isNull() | (body == ""), F.lit("empty"))
            .when(~body.endswith("</html>"), F.lit("truncated")))


def with_layout(pages: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach ``layout`` and ``item_title`` of each page's instrument (exact code).

    The instruments table is a dimension (one row per instrument); adaptive
    execution broadcasts it when it is small.
    """
    dim = instruments.select("instrument", "layout", "item_title")
    return pages.join(dim, "instrument", "inner")


# --------------------------------------------------------------------------
# HTML parsing (runs on executors).


def _classes(attrs) -> str | None:
    for k, v in attrs:
        if k == "class":
            return v if v is not None else ""
    return None


class _TableRows(HTMLParser):
    """Collects (date_text, price_text) for every ``div.row`` in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list] = []        # [date_text, price_text]
        self.div_stack: list[int | None] = []   # row index or None per open div
        self.capture: list[tuple[int, int]] = []  # (row index, 0 date / 1 price)
        self.p_open = False

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            cls = _classes(attrs)
            if cls is not None and "row" in cls.split():
                self.rows.append([None, None])
                self.div_stack.append(len(self.rows) - 1)
            else:
                self.div_stack.append(None)
        elif tag == "p":
            cls = _classes(attrs)
            self.capture = []
            self.p_open = True
            if cls is None:
                return
            open_rows = [i for i in self.div_stack if i is not None]
            is_date = "date" in cls.split()
            is_price = cls == "price buy"
            for i in open_rows:
                if is_date and self.rows[i][0] is None:
                    self.rows[i][0] = ""
                    self.capture.append((i, 0))
                if is_price and self.rows[i][1] is None:
                    self.rows[i][1] = ""
                    self.capture.append((i, 1))

    def handle_endtag(self, tag):
        if tag == "div" and self.div_stack:
            self.div_stack.pop()
        elif tag == "p":
            self.capture = []
            self.p_open = False

    def handle_data(self, data):
        for i, j in self.capture:
            self.rows[i][j] += data


class _FirstItem(HTMLParser):
    """Text of the first ``li`` whose ``title`` equals ``title`` exactly."""

    def __init__(self, title: str):
        super().__init__(convert_charrefs=True)
        self.title = title
        self.text: str | None = None
        self.depth = 0  # > 0 while inside the matching li
        self.done = False

    def handle_starttag(self, tag, attrs):
        if tag != "li":
            return
        if self.depth:
            self.depth += 1
            return
        if not self.done and self.text is None and any(
                k == "title" and v == self.title for k, v in attrs):
            self.text = ""
            self.depth = 1

    def handle_endtag(self, tag):
        if tag == "li" and self.depth:
            self.depth -= 1
            if not self.depth:
                self.done = True

    def handle_data(self, data):
        if self.depth:
            self.text += data


def _carry(out: pd.DataFrame, pdf: pd.DataFrame, at: list[int]) -> pd.DataFrame:
    """``out`` with the other columns of the page that each row comes from."""
    for name in pdf.columns.difference(["page_id", "html", "item_title"]):
        out[name] = pdf[name].take(at).array
    return out


def _few(batches, pages: int = 50):
    """A few pages at a time: a page has hundreds of rows, so those of a whole batch
    would take many times the memory of its bodies."""
    for pdf in batches:
        for start in range(0, len(pdf), pages):
            yield pdf.iloc[start:start + pages]


def _as_frames(batches, pages: int = 50):
    """Pages as pandas frames of a few each.  Bodies as Python texts take up to four
    times their bytes in Arrow, so a whole batch is never turned into texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, pages):
            yield batch.slice(start, pages).to_pandas()


def _table_rows(batches):
    for pdf in _few(batches):
        at, numbers, dates, prices = [], [], [], []
        for k, html in enumerate(pdf["html"]):
            parser = _TableRows()
            parser.feed(html)
            parser.close()
            for n, (d, p) in enumerate(parser.rows, start=1):
                at.append(k)
                numbers.append(n)
                dates.append(d)
                prices.append(p)
        yield _carry(pd.DataFrame({"page_id": pdf["page_id"].take(at).array, "row_no": pd.Series(numbers, dtype="int32"),
                                   "date_text": pd.Series(dates, dtype="object"),
                                   "price_text": pd.Series(prices, dtype="object")}), pdf, at)


def _first_items(batches):
    for pdf in batches:
        texts = []
        for html, title in zip(pdf["html"], pdf["item_title"]):
            if title is None:
                texts.append(None)
                continue
            parser = _FirstItem(title)
            parser.feed(html)
            parser.close()
            texts.append(parser.text)
        yield _carry(pd.DataFrame({"page_id": pdf["page_id"].array, "price_text": pd.Series(texts, dtype="object")}),
                     pdf, list(range(len(pdf))))


def _spread(pages: DataFrame) -> DataFrame:
    """Parse pages in the tasks that read them, without moving their bodies.

    Only an archive that is read by fewer tasks than there are cores, such as
    one small file, is spread over all cores first.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(2 * cores, "page_id")


def _parsed(pages: DataFrame, read: Sequence[str], carried: Sequence[str], parse, schema: str) -> DataFrame:
    """Parse each page once; the ``carried`` columns pass through the parser, so
    that no second scan of the pages has to fetch them."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    pages = pages.select("page_id", *read, *carried)
    types = [f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name in carried]
    schema = ", ".join([schema, *types])
    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        for rows in parse(_as_frames(batches)):
            yield pa.RecordBatch.from_pandas(rows, schema=target, preserve_index=False)

    return _spread(pages).mapInArrow(run, schema)


def extract_table_rows(pages: DataFrame, *carried: str) -> DataFrame:
    """Raw rows of usable yearly-table pages: page_id, row_no, date_text,
    price_text and the ``carried`` columns of the page."""
    return _parsed(pages, ["html"], carried, _table_rows, ROW_SCHEMA)


def extract_first_items(pages: DataFrame, *carried: str) -> DataFrame:
    """Text of the first buying-price item of usable daily-list pages, with the
    ``carried`` columns of the page."""
    return _parsed(pages, ["html", "item_title"], carried, _first_items, ITEM_SCHEMA)


# --------------------------------------------------------------------------
# From raw cell text to typed quotes.


def clean_table_rows(rows: DataFrame) -> DataFrame:
    """Data rows (header rows dropped) with their cleaned, typed date and price,
    and ``bad`` set when the row makes its page fail."""
    data = rows.where(F.col("date_text").isNull() | (F.col("date_text") != HEADER_DATE_TEXT))
    date = parse_ymd(reorder_date_text(F.col("date_text")))
    price = parse_price(normalize_price_text(F.col("price_text")))
    carried = [c for c in rows.columns if c not in ("page_id", "row_no", "date_text", "price_text")]
    return data.select("page_id", *carried, "row_no", date.alias("date"), price.alias("buying_price"),
                       (date.isNull() | price.isNull()).alias("bad"))


def yearly_quotes(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quotes and failed pages from usable yearly-table pages.

    ``pages`` carries page_id, instrument, fetched_at, html.  Returns
    (quotes: page_id, instrument, fetched_at, row_no, date, buying_price;
    failed: page_id, reason='bad_row').  A page fails whole when any of its
    data rows lacks a cell or has an unreadable date or price.

    The page-level verdict is a window over each page's rows, and the typed
    rows are checkpointed to reliable storage, so the HTML is parsed once
    however many outputs use it.
    """
    rows = clean_table_rows(extract_table_rows(pages, "instrument", "fetched_at"))
    flagged = rows.withColumn(
        "page_bad", F.max(F.col("bad").cast("int")).over(Window.partitionBy("page_id")))
    flagged = _materialize(flagged)
    failed = (flagged.where(F.col("page_bad") == 1).select("page_id").distinct()
              .select("page_id", F.lit("bad_row").alias("reason")))
    quotes = flagged.where(F.col("page_bad") == 0).select(
        "page_id", "instrument", "fetched_at", "row_no", "date", "buying_price")
    return quotes, failed


def daily_quotes(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quotes and failed pages from usable daily-list pages.

    ``pages`` carries page_id, instrument, period, fetched_at, html,
    item_title.  The quote is dated by the page's period.  A page fails with
    'no_item' when no item matches and 'bad_value' when its text is not a
    decimal with at most four places (surrounding blanks ignored).
    """
    items = extract_first_items(pages, "instrument", "period", "fetched_at")
    price = parse_price(trim_blanks(F.col("price_text")))
    typed = items.select("page_id", "instrument", "fetched_at", F.lit(1).alias("row_no"),
                         parse_ymd(F.col("period")).alias("date"), price.alias("buying_price"),
                         F.when(F.col("price_text").isNull(), F.lit("no_item"))
                         .when(price.isNull(), F.lit("bad_value")).alias("reason"))
    typed = _materialize(typed)
    failed = typed.where(F.col("reason").isNotNull()).select("page_id", "reason")
    quotes = typed.where(F.col("reason").isNull()).drop("reason")
    return quotes, failed


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage after the per-page Python step.

    A reliable checkpoint (written below ``spark.checkpoint.dir``) survives
    executor loss, unlike a local one, and later actions read the typed rows
    instead of parsing the pages again.
    """
    from kasa.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def newest_quote(quotes: DataFrame) -> DataFrame:
    """Per instrument and date, the quote of the latest fetch (ties: larger
    page_id, then later row).  Keeps ``fetched_at`` and ``page_id``."""
    order = F.struct("fetched_at", "page_id", "row_no")
    return (quotes.groupBy("instrument", "date")
            .agg(F.max_by(F.struct("buying_price", "fetched_at", "page_id"), order).alias("w"))
            .select("instrument", "date", "w.buying_price", "w.fetched_at", "w.page_id"))
