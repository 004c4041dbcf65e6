"""Saved web pages -> rows: drop-down choices and meet result tables.

Pages are rows with a page_id and html. Drop-downs and result tables nest elements and hold
character references, which regular expressions cannot read reliably, so each page is parsed by
the standard library's HTML parser inside ``mapInPandas``, one Arrow batch of pages at a time.

A results page shows one athlete: the team drop-down (``team_filter``) and the athlete
drop-down (``gymnast_filter``) have the shown team and athlete selected, and every result row
(an element with classes ``rt-tr`` and ``-odd`` or ``-even``) holds nine cells: date,
opponent, a column that is not kept, VT, UB, BB, FX, AA and the venue flag.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymcast.functions.text import plain_number, strip
from gymcast.sources.tables import COLLECTION_KEY, TABLE_COLUMNS

DROPDOWNS = {"team": "team_filter", "athlete": "gymnast_filter"}
RESULT_COLUMNS = ("meet_date", "opponent", "vt", "ub", "bb", "fx", "aa", "home_away")
ROW_COLUMNS = (*RESULT_COLUMNS, "team", "athlete_id", "name")

_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def _unescape(col: F.Column) -> F.Column:
    for src, dst in _ENTITIES:
        col = F.replace(col, F.lit(src), F.lit(dst))
    return col


class _ResultPage(HTMLParser):
    """Collects result-row cell texts and the selected drop-down choices of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.selected: dict[str, tuple[str, str]] = {}
        self.options: list[tuple[str | None, str, str]] = []
        self._div_depth = 0
        self._row_depth = None
        self._cell: list[str] | None = None
        self._select = None
        self._option = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "div":
            self._div_depth += 1
            classes = (a.get("class") or "").split()
            if self._row_depth is None and "rt-tr" in classes and ("-odd" in classes or "-even" in classes):
                self._row_depth = self._div_depth
                self.rows.append([])
            elif self._row_depth is not None:
                self._cell = []
        elif tag == "select":
            self._select = a.get("id")
        elif tag == "option" and self._select:
            self._end_option()
            self._option = [a.get("value") or "", "selected" in a, []]

    def handle_endtag(self, tag):
        if tag == "div":
            if self._cell is not None and self._row_depth is not None:
                self.rows[-1].append("".join(self._cell).strip())
                self._cell = None
            if self._row_depth == self._div_depth:
                self._row_depth = None
            self._div_depth -= 1
        elif tag == "option":
            self._end_option()
        elif tag == "select":
            self._end_option()
            self._select = None

    def _end_option(self):
        if self._option is not None:
            value, chosen, text = self._option
            choice = (value.strip(), "".join(text).strip())
            self.options.append((self._select, *choice))
            if chosen:
                self.selected[self._select] = choice
            self._option = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
        if self._option is not None:
            self._option[2].append(data)


def _parse_options(batches):
    kinds = {element: kind for kind, element in DROPDOWNS.items()}
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            parser = _ResultPage()
            parser.feed(html or "")
            parser.close()
            for position, (select, value, label) in enumerate(parser.options):
                if select in kinds and value:
                    out.append((page_id, kinds[select], position, value, label))
        yield pd.DataFrame(out, columns=["page_id", "kind", "position", "id", "label"])


def extract_options(pages: DataFrame) -> DataFrame:
    """(page_id, kind, position, id, label) for every choice of the two drop-downs; empty ids skipped."""
    return pages.select("page_id", "html").mapInPandas(
        _parse_options, "page_id long, kind string, position int, id string, label string"
    )


def result_rows(pages: DataFrame, *keys: str) -> DataFrame:
    """Result rows of every page as text, with their ``position`` on it, beside the page's ``keys``."""

    def parse(batches):
        for pdf in batches:
            out = []
            for html, *page in pdf[["html", *keys]].itertuples(index=False):
                parser = _ResultPage()
                parser.feed(html or "")
                team = parser.selected.get(DROPDOWNS["team"], ("", None))[1]
                athlete_id, name = parser.selected.get(DROPDOWNS["athlete"], (None, None))
                for position, cells in enumerate(parser.rows):
                    if len(cells) >= 9:
                        out.append((*page, position, *cells[:2], *cells[3:9], team, athlete_id, name))
            yield pd.DataFrame(out, columns=[*keys, "position", *ROW_COLUMNS])

    kept = "".join(f"{k} {pages.schema[k].dataType.simpleString()}, " for k in keys)
    texts = ", ".join(f"{c} string" for c in ROW_COLUMNS)
    return pages.select("html", *keys).mapInPandas(parse, f"{kept}position int, {texts}")


def with_numbers(rows: DataFrame) -> DataFrame:
    """Scores that are plain decimal numbers and whole athlete ids as numbers; other texts become null."""
    scores = {c: plain_number(F.col(c)) for c in ("vt", "ub", "bb", "fx", "aa")}
    return rows.withColumns(scores | {"athlete_id": F.col("athlete_id").try_cast("bigint")})


def extract_score_rows(pages: DataFrame) -> DataFrame:
    """Result rows of saved athlete pages, with scores read as numbers (blank and other texts are null)."""
    return with_numbers(result_rows(pages, "page_id")).drop("position")


def latest_scores(rows: DataFrame) -> DataFrame:
    """Result rows in the columns of ``meet_scores``, the one saved last of each scraped row.

    ``rows`` are :func:`result_rows` with ``league``, ``saved_at`` and ``page_id``. Of pages saved at
    the same time the greater id wins, and on one page the later row. Rows without a whole athlete
    id are left out.
    """
    typed = with_numbers(rows).where("athlete_id IS NOT NULL").withColumn("collected_at", F.col("saved_at"))
    values = [c for c in TABLE_COLUMNS["meet_scores"] if c not in COLLECTION_KEY]
    last = F.max_by(F.struct(*values), F.struct("saved_at", "page_id", "position"))
    return typed.groupBy(*COLLECTION_KEY).agg(last.alias("_last")).select(*COLLECTION_KEY, "_last.*").select(
        *TABLE_COLUMNS["meet_scores"]
    )


def extract_links(pages: DataFrame, css_class: str | None = None) -> DataFrame:
    """Non-empty text of every link of each page (optionally only links with ``css_class``),
    such as the matchup lines of a saved schedule page."""
    attrs = rf'[^>]*class="[^"]*\b{css_class}\b[^"]*"[^>]*' if css_class else r"[^>]*"
    texts = F.regexp_extract_all("html", F.lit(rf"(?s)<a{attrs}>(.*?)</a>"), 1)
    rows = pages.select("page_id", F.posexplode(texts).alias("position", "raw"))
    text = strip(_unescape(F.regexp_replace("raw", r"<[^>]*>", "")))
    return rows.select("page_id", F.col("position").cast("int"), text.alias("text")).filter(F.col("text") != "")


class _Links(HTMLParser):
    """The text of each link that has a class."""

    def __init__(self, css_class: str):
        super().__init__()
        self.css_class, self.texts, self._open = css_class, [], False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._open = self.css_class in (dict(attrs).get("class") or "").split()
            if self._open:
                self.texts.append("")

    def handle_endtag(self, tag):
        self._open = self._open and tag != "a"

    def handle_data(self, data):
        if self._open:
            self.texts[-1] += data


def _parse_matchups(batches):
    for pdf in batches:
        out = []
        for league, week, html in zip(pdf["league"], pdf["week"], pdf["html"]):
            parser = _Links("schedule-link")
            parser.feed(html)
            parser.close()
            shown = [text.strip() for text in parser.texts if text.strip()]
            out += [(league, week, position, text) for position, text in enumerate(shown, 1)]
        yield pd.DataFrame(out, columns=["league", "week", "position", "matchup"])


def schedule_lines(pages: DataFrame) -> DataFrame:
    """The meets of each league and week, from the page that was saved last.

    Null and empty pages don't count. Of pages saved at the same time the greater id wins; repeated rows
    of a page are one page. Meets without text are left out, and a week without any has no rows.
    """
    readable = pages.filter(F.col("html") != "")
    last = readable.groupBy("league", "week").agg(F.max(F.struct("saved_at", "page_id")).alias("_last")).select("league", "week", "_last.*")
    same = [readable[c].eqNullSafe(last[c]) for c in ("league", "week", "saved_at", "page_id")]
    chosen = readable.join(last, same, "left_semi").groupBy("league", "week").agg(F.max("html").alias("html"))
    return chosen.mapInPandas(_parse_matchups, "league string, week int, position int, matchup string")
