"""Price lists: saved price pages -> listing rows -> a clean price per athlete name and event.

Pages hold three position-aligned lists (names, prices, bios). Pairing them is an
``arrays_zip`` over the lists cut to the shortest length followed by ``posexplode``, all
inside the JVM. Parsing uses regular expressions and ``split``; only the ASCII folding of
names needs Python (Unicode decomposition), done in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymcast.config import EVENTS
from gymcast.functions.text import fold_name, plain_number, strip, without_brackets

# A label "NAME (XX)": one space, then a two-character word code in brackets at the end.
LABEL_PATTERN = r"^(.*) \((\w\w)\)$"


def _size0(col: str) -> F.Column:
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(col))


def extract_listings(pages: DataFrame) -> DataFrame:
    """One row per position up to the shortest list whose stripped name is not empty."""
    n = F.least(_size0("names"), _size0("prices"), _size0("bios"))
    cut = pages.select(
        "page_id", "league", "filter_event",
        F.arrays_zip(
            F.slice(F.coalesce("names", F.array().cast("array<string>")), 1, n).alias("name"),
            F.slice(F.coalesce("prices", F.array().cast("array<string>")), 1, n).alias("price"),
            F.slice(F.coalesce("bios", F.array().cast("array<string>")), 1, n).alias("bio"),
        ).alias("_items"),
    )
    rows = cut.select("page_id", "league", "filter_event", F.posexplode("_items").alias("_pos", "_item"))
    label = strip(F.col("_item.name"))
    return rows.select(
        "page_id", "league", "filter_event", (F.col("_pos") + 1).cast("int").alias("position"),
        label.alias("label"), F.col("_item.price").alias("price_text"), F.col("_item.bio").alias("bio"),
    ).filter(F.col("label") != "")


def parse_listings(listings: DataFrame) -> DataFrame:
    """Name and event from the label, year and team from the bio, and the price text.

    Adds ``price`` (null when the text is not a number) before any rows are dropped.
    """
    tagged = F.col("label").rlike(LABEL_PATTERN)
    name = F.when(tagged, F.regexp_extract("label", LABEL_PATTERN, 1)).otherwise(F.col("label"))
    event = F.when(tagged, F.regexp_extract("label", LABEL_PATTERN, 2)).otherwise(F.lit(""))
    bio = strip(F.col("bio"))
    parts = F.split(bio, " - ", -1)
    three = F.size(parts) == 3
    class_year = F.when(three, F.get(parts, 0)).otherwise(F.lit(""))
    team = F.when(three, F.get(parts, 1)).otherwise(bio)
    price = plain_number(F.translate("price_text", "$,", ""))
    return listings.select(
        "page_id", "position", "league", name.alias("name"), class_year.alias("class_year"),
        team.alias("team"), event.alias("event"), price.alias("price"),
    )


def build_price_list(pages: DataFrame) -> DataFrame:
    """The clean price list: readable prices only, names folded to ASCII, nothing deduplicated."""
    parsed = parse_listings(extract_listings(pages)).filter(F.col("price").isNotNull())
    return parsed.withColumn("name", fold_name("name"))


def unpriced_listings(pages: DataFrame) -> DataFrame:
    """Listing rows dropped because their price text is not a number."""
    return parse_listings(extract_listings(pages)).filter(F.col("price").isNull())


def fold_names(names: DataFrame) -> DataFrame:
    """Distinct non-null names with their ASCII folding (each name folded once)."""
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    return distinct.select("name", fold_name("name").alias("folded"))


def listing_audit(pages: DataFrame) -> DataFrame:
    """Per page: list sizes, whether they disagree, and whether the event filter seems off."""
    tag = F.concat(F.lit("("), F.col("filter_event"), F.lit(")"))
    first_five = F.slice(F.coalesce("names", F.array().cast("array<string>")), 1, 5)
    tagged = F.size(F.filter(first_five, lambda x: F.instr(x, tag) > 0))
    out = pages.select(
        "page_id", _size0("names").alias("n_names"), _size0("prices").alias("n_prices"),
        _size0("bios").alias("n_bios"), tagged.cast("int").alias("tagged"),
    )
    mismatch = ~((F.col("n_names") == F.col("n_prices")) & (F.col("n_prices") == F.col("n_bios")))
    return out.select(
        "page_id", "n_names", "n_prices", "n_bios", mismatch.alias("count_mismatch"), "tagged",
        ((F.col("n_names") > 0) & (F.col("tagged") < 3)).alias("filter_suspect"),
    )


def price_coverage(prices: DataFrame) -> DataFrame:
    """Names priced on fewer than five distinct events, with the missing codes in event order."""
    codes = F.array(*[F.lit(e) for e in EVENTS])
    known = F.when(F.col("event").isin(*EVENTS), F.col("event"))
    per_name = prices.groupBy("league", "name").agg(F.collect_set(known).alias("_have"))
    missing = F.filter(codes, lambda c: ~F.array_contains(F.col("_have"), c))
    return per_name.select(
        "league", "name", F.size("_have").cast("int").alias("n_events"),
        F.array_join(missing, ",").alias("missing"),
    ).filter(F.col("n_events") < len(EVENTS))


def link_prices(prices: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach athlete ids by exact (league, name); the roster's team wins when matched."""
    r = roster.select("league", "name", "athlete_id", F.col("team").alias("_roster_team"))
    return prices.join(r, ["league", "name"], "left").select(
        "page_id", "position", "league", "name", "event", "price", "athlete_id",
        F.coalesce(F.col("_roster_team"), F.col("team")).alias("team"),
    )


def unlinked_athletes(linked: DataFrame, roster: DataFrame) -> DataFrame:
    """Priced names without an athlete, per league, with the athlete whose name differs only in spelling.

    Names are compared in ASCII, without regard to case and outer white space. ``listings`` counts the price
    rows, ``candidates`` the athletes of that name; only a single one is named, as namesakes can't be told apart.
    """
    def spelling(name: F.Column) -> F.Column:
        return F.lower(strip(name))

    lost = linked.filter(F.col("athlete_id").isNull()).groupBy("league", "name").agg(F.count("*").alias("listings"))
    known = roster.select("league", "name", "athlete_id").filter(F.col("name").isNotNull()).distinct()
    known = known.select("league", spelling(fold_name("name")).alias("_spelling"), "athlete_id", F.col("name").alias("_roster_name"))
    known = known.groupBy("league", "_spelling").agg(
        F.count_distinct("athlete_id").alias("candidates"), F.min("athlete_id").alias("_athlete"), F.min("_roster_name").alias("_roster_name")
    )
    found = lost.withColumn("_spelling", spelling(F.col("name"))).join(known, ["league", "_spelling"], "left")
    single = F.col("candidates") == 1
    return found.select(
        "league", "name", "listings", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(single, F.col("_athlete")).alias("athlete_id"), F.when(single, F.col("_roster_name")).alias("roster_name"),
    )


def tracked_teams(roster: DataFrame, prices: DataFrame) -> DataFrame:
    """Roster teams per league that match a price-list team once brackets are removed."""
    teams = roster.select("league", "team").distinct().withColumn("_key", without_brackets("team"))
    priced = prices.select("league", without_brackets("team").alias("_key")).distinct()
    return teams.join(priced, ["league", "_key"], "left_semi").select("league", "team")


# Reference SQL (DuckDB). Folding uses strip_accents after the fixed replacements, which
# agrees with decomposition plus dropping non-ASCII on names made of accented Latin letters.
_FOLD = (
    "regexp_replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace("
    "replace({x}, 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'), 'ß', 'ss'), '‘', ''''), "
    "'’', ''''), '–', '-'), '—', '-')), '[^\\x00-\\x7F]', '', 'g')"
)


def fold_sql(expr: str) -> str:
    return _FOLD.format(x=expr)


_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _strip_sql(expr: str) -> str:
    return _STRIP.format(x=expr)


LISTINGS_CTE = """
pz AS (
  SELECT page_id, league, filter_event, coalesce(names, []) AS names, coalesce(prices, []) AS prices,
         coalesce(bios, []) AS bios,
         least(len(coalesce(names, [])), len(coalesce(prices, [])), len(coalesce(bios, []))) AS n
  FROM price_pages
),
listings AS (
  SELECT page_id, league, filter_event, CAST(i AS INTEGER) AS position,
         """ + _strip_sql("names[i]") + """ AS label, prices[i] AS price_text, bios[i] AS bio
  FROM pz, LATERAL (SELECT unnest(range(1, n + 1)) AS i)
  WHERE """ + _strip_sql("names[i]") + """ <> ''
),
parsed_listings AS (
  SELECT page_id, position, league,
    CASE WHEN regexp_matches(label, '^(.*) \\((\\w\\w)\\)$') THEN regexp_extract(label, '^(.*) \\((\\w\\w)\\)$', 1) ELSE label END AS raw_name,
    CASE WHEN len(string_split(""" + _strip_sql("bio") + """, ' - ')) = 3 THEN string_split(""" + _strip_sql("bio") + """, ' - ')[1] ELSE '' END AS class_year,
    CASE WHEN len(string_split(""" + _strip_sql("bio") + """, ' - ')) = 3 THEN string_split(""" + _strip_sql("bio") + """, ' - ')[2] ELSE """ + _strip_sql("bio") + """ END AS team,
    CASE WHEN regexp_matches(label, '^(.*) \\((\\w\\w)\\)$') THEN regexp_extract(label, '^(.*) \\((\\w\\w)\\)$', 2) ELSE '' END AS event,
    CASE WHEN regexp_full_match(trim(replace(replace(price_text, '$', ''), ',', '')), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
      THEN TRY_CAST(replace(replace(price_text, '$', ''), ',', '') AS DOUBLE) END AS price
  FROM listings
),
prices AS (
  SELECT page_id, position, league, """ + fold_sql("raw_name") + """ AS name, class_year, team, event, price
  FROM parsed_listings WHERE price IS NOT NULL
),
roster AS (SELECT DISTINCT league, athlete_id, name, team FROM meet_scores)"""

EXTRACT_LISTINGS_SQL = "WITH " + LISTINGS_CTE + "\nSELECT * FROM listings"

BUILD_PRICE_LIST_SQL = "WITH " + LISTINGS_CTE + "\nSELECT * FROM prices"

FOLD_NAMES_SQL = "SELECT DISTINCT name, " + fold_sql("name") + " AS folded FROM meet_scores WHERE name IS NOT NULL"

LISTING_AUDIT_SQL = """
WITH s AS (
  SELECT page_id, CAST(coalesce(len(names), 0) AS INTEGER) AS n_names,
         CAST(coalesce(len(prices), 0) AS INTEGER) AS n_prices,
         CAST(coalesce(len(bios), 0) AS INTEGER) AS n_bios,
         CAST(len(list_filter(coalesce(names, [])[1:5], lambda x: strpos(x, '(' || filter_event || ')') > 0)) AS INTEGER) AS tagged
  FROM price_pages
)
SELECT page_id, n_names, n_prices, n_bios, NOT (n_names = n_prices AND n_prices = n_bios) AS count_mismatch,
       tagged, n_names > 0 AND tagged < 3 AS filter_suspect
FROM s"""

PRICE_COVERAGE_SQL = "WITH " + LISTINGS_CTE + """,
g AS (
  SELECT league, name, list_distinct(list(event) FILTER (WHERE event IN ('VT', 'UB', 'BB', 'FX', 'AA'))) AS have
  FROM prices GROUP BY league, name
)
SELECT league, name, CAST(len(coalesce(have, [])) AS INTEGER) AS n_events,
       array_to_string(list_filter(['VT', 'UB', 'BB', 'FX', 'AA'], lambda c: NOT list_contains(coalesce(have, []), c)), ',') AS missing
FROM g WHERE len(coalesce(have, [])) < 5"""

LINK_PRICES_SQL = "WITH " + LISTINGS_CTE + """
SELECT p.page_id, p.position, p.league, p.name, p.event, p.price, r.athlete_id, coalesce(r.team, p.team) AS team
FROM prices p LEFT JOIN roster r ON r.league = p.league AND r.name = p.name"""

TRACKED_TEAMS_SQL = "WITH " + LISTINGS_CTE + """,
rt AS (SELECT DISTINCT league, team FROM roster)
SELECT league, team FROM rt
WHERE EXISTS (
  SELECT 1 FROM prices p WHERE p.league = rt.league
    AND """ + _strip_sql("regexp_replace(p.team, '\\([^)]*\\)', '', 'g')") + """ = """ + _strip_sql("regexp_replace(rt.team, '\\([^)]*\\)', '', 'g')") + """
)"""
