"""Road-advisory pages: extraction, keyed snapshots and the sighting history.

Pages are tokenised on executors (:mod:`tripmart.functions.html`); the entry
rules then run as window functions over the positioned blocks of each section:

* an h3/h4, or a bare strong of at most 150 characters, opens a location (and
  clears the pending label) unless it names the festivals-and-events block,
  which turns the event flag on for the rest of the section;
* a bare strong that is exactly a field label plus a colon sets the label;
* empty blocks and those starting ``*Note`` are ignored;
* under a location, a paragraph is an entry with the dates it mentions, and a
  list item is an entry when a label is open or it splits as a street segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tripmart.functions import html as html_tokens
from tripmart.functions.html import BLOCK_SCHEMA, tokenize_batches
from tripmart.functions.text import content_key, first_last_count, mentioned_dates, segment_parts
from tripmart.operators.loads import first_per_key

# A bare strong that is a field label: one of these names and a colon, any case.
LABEL = r"(?iUd)^(Location\(s\)|Route|Formation|Dispersal|Miscellaneous)\s*:\s*$"
# The heading of the festivals, parades and events block.
EVENT_BLOCK = r"(?iUd)^Festivals?,?\s*Parades and Events$"
MAX_HEADING_LEN = 150
WEEK_MARKER = "Weekly Traffic Advisory for"
SCRAPE_DATE = r"weektraf_(\d{4}-\d{2}-\d{2})\.html"


def scrape_date(file_name: Column) -> Column:
    return F.try_to_date(F.regexp_extract(file_name, SCRAPE_DATE, 1), "yyyy-MM-dd")


def page_blocks(pages: DataFrame) -> DataFrame:
    """Positioned h2, p, li and section blocks of every page (Arrow batches in and out).

    The tokenizer module is shipped to the Python workers by value, so executors
    need only the standard library and pandas.
    """
    cloudpickle.register_pickle_by_value(html_tokens)
    return pages.select("page_id", "html").mapInPandas(tokenize_batches, BLOCK_SCHEMA)


def page_weeks(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Scrape date and announced advisory week of every page."""
    heads = (
        blocks.filter((F.col("kind") == "h2") & F.col("text").contains(WEEK_MARKER))
        .groupBy("page_id")
        .agg(F.min_by("text", "pos").alias("advisory_week_text"))
    )
    dates = mentioned_dates(F.col("advisory_week_text"))
    return (
        pages.select("page_id", "file_name").join(heads, "page_id", "left")
        .select(
            "page_id",
            scrape_date(F.col("file_name")).alias("scrape_date"),
            F.coalesce("advisory_week_text", F.lit("")).alias("advisory_week_text"),
            F.try_element_at(dates, F.lit(1)).alias("advisory_week_start"),
            F.try_element_at(dates, F.lit(2)).alias("advisory_week_end"),
        )
    )


def date_mentions(blocks: DataFrame) -> DataFrame:
    """Every paragraph of every page with the dates it mentions, in text order."""
    dates = mentioned_dates(F.col("text"))
    first, last, count = first_last_count(F.col("dates"))
    return (
        blocks.filter(F.col("kind") == "p")
        .select("page_id", F.col("pos").alias("p_pos"), "text", dates.alias("dates"))
        .select("page_id", "p_pos", "text", "dates",
                first.alias("date_first_mentioned"), last.alias("date_last_mentioned"),
                count.alias("n_dates_mentioned"))
    )


def segment_split(blocks: DataFrame) -> DataFrame:
    """Every non-empty list item split into street, from and to where it can be."""
    parts = segment_parts(F.col("text"))
    return (
        blocks.filter((F.col("kind") == "li") & (F.col("text") != ""))
        .select("page_id", F.col("pos").alias("li_pos"), "text",
                *[parts[c].alias(c) for c in ("street_name", "from_street", "to_street", "is_split")])
    )


def _usable(t: Column) -> Column:
    return (t != "") & ~t.startswith("*Note")


def extract_entries(blocks: DataFrame) -> DataFrame:
    """One row per advisory entry, keeping its place on the page.

    Partitioned by (page, section) and ordered by block position, so each
    window holds one section of one page.
    """
    t, tag = F.col("text"), F.col("tag")
    heading = tag.isin("h3", "h4", "strong") & _usable(t)
    is_label = heading & (tag == "strong") & t.rlike(LABEL)
    too_long = (tag == "strong") & (F.length(t) > MAX_HEADING_LEN)
    is_event = heading & ~is_label & ~too_long & t.rlike(EVENT_BLOCK)
    opens_location = heading & ~is_label & ~too_long & ~is_event

    w = (Window.partitionBy("page_id", "pos").orderBy("sub", "sub2")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    state = (
        blocks.filter(F.col("kind") == "sec")
        .withColumns({
            "_loc": F.when(opens_location, t),
            "_label": F.when(is_label, F.regexp_extract(t, LABEL, 1)).when(opens_location, F.lit("")),
            "_event": F.when(is_event, F.lit(1)).otherwise(F.lit(0)),
        })
        .withColumns({
            "section_id": F.first("attr_id").over(w),
            "section_name": F.first("text").over(w),
            "location_name": F.last("_loc", ignorenulls=True).over(w),
            "detail_label": F.nullif(F.last("_label", ignorenulls=True).over(w), F.lit("")),
            "entry_type": F.when(F.max("_event").over(w) == 1, "event").otherwise("construction"),
        })
    )
    seg = segment_parts(t)
    para = (tag == "p") & _usable(t)
    item = (tag == "li") & (t != "") & (F.col("detail_label").isNotNull() | seg["is_split"])
    entries = state.filter(F.col("location_name").isNotNull() & (para | item))
    dates = F.when(tag == "p", mentioned_dates(t))
    first, last, _ = first_last_count(dates)
    return entries.select(
        "page_id",
        F.col("pos").alias("section_pos"),
        F.col("sub").alias("block_pos"),
        F.col("sub2").alias("item_pos"),
        "section_id", "section_name", "location_name", "entry_type",
        F.when(tag == "li", F.col("detail_label")).alias("detail_label"),
        t.alias("advisory_text"),
        F.when(tag == "li", seg["street_name"]).alias("street_name"),
        F.when(tag == "li", seg["from_street"]).alias("from_street"),
        F.when(tag == "li", seg["to_street"]).alias("to_street"),
        first.alias("date_first_mentioned"),
        last.alias("date_last_mentioned"),
        F.coalesce(F.size(dates), F.lit(0)).cast("int").alias("n_dates_mentioned"),
    )


ENTRY_COLUMNS = [
    "page_id", "scrape_date", "section_id", "section_name", "location_name", "entry_type",
    "detail_label", "advisory_text", "street_name", "from_street", "to_street",
    "date_first_mentioned", "date_last_mentioned", "n_dates_mentioned",
    "advisory_week_start", "advisory_week_end", "advisory_week_text", "source_url",
]
ORDER_COLUMNS = ["section_pos", "block_pos", "item_pos"]


def page_entries(pages: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Entries of every page with the page's scrape date, week and feed."""
    blocks = blocks if blocks is not None else page_blocks(pages)
    weeks = page_weeks(pages, blocks)
    meta = pages.select("page_id", "source_url").join(weeks, "page_id")
    return extract_entries(blocks).join(meta, "page_id").select(*ENTRY_COLUMNS, *ORDER_COLUMNS)


def parse_yield(pages: DataFrame, blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """Sections, locations, entries and split segments per page; ``empty`` pages fail their load."""
    sections = blocks.filter((F.col("kind") == "h2") & F.col("attr_id").isNotNull()).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("sections"))
    counts = entries.groupBy("page_id").agg(
        F.count_distinct("location_name").alias("locations"),
        F.count(F.lit(1)).alias("entries"),
        F.count("from_street").alias("split_segments"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        pages.select("page_id").join(sections, "page_id", "left").join(counts, "page_id", "left")
        .select(
            "page_id",
            F.coalesce("sections", zero).alias("sections"),
            F.coalesce("locations", zero).alias("locations"),
            F.coalesce("entries", zero).alias("entries"),
            F.coalesce("split_segments", zero).alias("split_segments"),
            (F.coalesce("entries", zero) == 0).alias("empty"),
        )
    )


def empty_pages(pages: DataFrame, yields: DataFrame) -> DataFrame:
    """The whole rows of pages whose yield is ``empty``."""
    return pages.join(yields.filter("empty"), "page_id", "left_semi")


def closure_key() -> Column:
    """Content key of an advisory: section id, location, label ('~' when none) and text."""
    return content_key(F.col("section_id"), F.col("location_name"),
                       F.coalesce(F.col("detail_label"), F.lit("~")), F.col("advisory_text"))


def snapshot_key() -> Column:
    """The content key prefixed by the scrape date: one key per advisory per scrape."""
    return content_key(F.date_format("scrape_date", "yyyy-MM-dd"), F.col("section_id"),
                       F.col("location_name"), F.coalesce(F.col("detail_label"), F.lit("~")),
                       F.col("advisory_text"))


def keyed_snapshot(entries: DataFrame) -> DataFrame:
    """One row per ``advisory_sk``: the entry of the smallest page id, first on the page.

    Replayed pages carry the same keys, so they collapse here (an aggregate, so
    a key repeated on many pages is reduced inside each task first).
    """
    keyed = entries.withColumn("advisory_sk", snapshot_key())
    return first_per_key(keyed, ["advisory_sk"], ["page_id", *ORDER_COLUMNS])


RAW_COLUMNS = ENTRY_COLUMNS + ["advisory_sk"]

HISTORY_COLUMNS = [
    "closure_bk", "section_id", "section_name", "borough", "location_name", "entry_type",
    "detail_label", "street_name", "from_street", "to_street", "advisory_text",
    "effective_from", "effective_to", "advisory_week_start", "advisory_week_end",
    "first_seen_scrape", "last_seen_scrape", "is_current", "times_seen",
    "source_system", "source_url", "ingested_at", "batch_id",
]


def section_borough(section_name: Column) -> Column:
    """The borough of a section: the first of a pair, or ``Crossings`` for the bridges."""
    return F.when(section_name.contains("Crossings"), F.lit("Crossings")).otherwise(F.substring_index(section_name, "/", 1))


def staged_sightings(raw: DataFrame) -> DataFrame:
    """Raw snapshot rows keyed by content, with borough and effective dates."""
    return raw.select(
        closure_key().alias("closure_bk"),
        "section_id", "section_name", section_borough(F.col("section_name")).alias("borough"),
        "location_name", "entry_type", "detail_label", "street_name", "from_street",
        "to_street", "advisory_text",
        F.col("date_first_mentioned").alias("effective_from"),
        F.col("date_last_mentioned").alias("effective_to"),
        "advisory_week_start", "advisory_week_end", "scrape_date", "source_url",
    )


_FIRST_SIGHTING = [
    "section_id", "section_name", "borough", "location_name", "entry_type", "detail_label",
    "street_name", "from_street", "to_street", "advisory_text", "effective_from",
    "advisory_week_start", "advisory_week_end", "source_url",
]


def fold_history(raw: DataFrame, source_system: str, ingested_at: Column, batch_id: str) -> DataFrame:
    """The sighting history after merging every scrape date in ascending order.

    Folding "insert new keys; advance last sighting, count and end date of keys
    seen again; close keys not seen" over dates in order has a closed form per
    key, so the whole backfill is one aggregate:
    first/last sighting = min/max scrape date, times seen = distinct dates,
    end date = the last non-NULL end date in date order, current = seen on the
    latest scrape date, everything else from the first sighting.
    """
    s = staged_sightings(raw)
    latest = raw.agg(F.max("scrape_date")).first()[0]
    d = F.col("scrape_date")
    per_key = s.groupBy("closure_bk").agg(
        F.min_by(F.struct(*_FIRST_SIGHTING), d).alias("_first"),
        F.min(d).alias("first_seen_scrape"),
        F.max(d).alias("last_seen_scrape"),
        F.count_distinct(d).cast("int").alias("times_seen"),
        F.max_by(F.col("effective_to"), F.when(F.col("effective_to").isNotNull(), d)).alias("effective_to"),
    )
    return (
        per_key.select(
            "closure_bk",
            *[F.col("_first")[c].alias(c) for c in _FIRST_SIGHTING],
            "effective_to", "first_seen_scrape", "last_seen_scrape",
            (F.col("last_seen_scrape") == F.lit(latest)).alias("is_current"),
            "times_seen",
            F.lit(source_system).alias("source_system"),
            ingested_at.alias("ingested_at"),
            F.lit(batch_id).alias("batch_id"),
        )
        .select(*HISTORY_COLUMNS)
    )


def merge_sightings(history: DataFrame | None, snapshot: DataFrame, scrape: dt.date,
                    source_system: str, ingested_at: Column, batch_id: str) -> DataFrame:
    """One merge-and-close step of the history for the scrape date ``scrape``.

    ``snapshot`` holds the raw rows of that date. A new key is inserted; a held
    key seen on a later date advances its last sighting, count and end date; a
    held key seen again on the same or an earlier date only becomes current.
    Then keys whose last sighting is before ``scrape`` are closed. A full outer
    join on the key; replaying a date gives the same history.
    """
    s = staged_sightings(snapshot).drop("scrape_date").alias("s")
    new_rows = s.select(
        "closure_bk", *[c for c in _FIRST_SIGHTING],
        "effective_to",
        F.lit(scrape).alias("first_seen_scrape"), F.lit(scrape).alias("last_seen_scrape"),
        F.lit(True).alias("is_current"), F.lit(1).alias("times_seen"),
        F.lit(source_system).alias("source_system"), ingested_at.alias("ingested_at"),
        F.lit(batch_id).alias("batch_id"),
    ).select(*HISTORY_COLUMNS)
    if history is None:
        return new_rows
    h = history.alias("h")
    n = new_rows.alias("n")
    j = h.join(n, F.col("h.closure_bk") == F.col("n.closure_bk"), "full_outer")
    held, seen = F.col("h.closure_bk").isNotNull(), F.col("n.closure_bk").isNotNull()
    advance = held & seen & (F.col("h.last_seen_scrape") < F.lit(scrape))
    cols = []
    for c in HISTORY_COLUMNS:
        if c == "last_seen_scrape":
            v = F.when(advance, F.lit(scrape)).otherwise(F.coalesce(F.col("h." + c), F.col("n." + c)))
        elif c == "times_seen":
            v = F.when(advance, F.col("h.times_seen") + 1).otherwise(F.coalesce(F.col("h." + c), F.col("n." + c)))
        elif c == "effective_to":
            v = F.when(advance, F.coalesce(F.col("n.effective_to"), F.col("h.effective_to"))).otherwise(
                F.when(held, F.col("h.effective_to")).otherwise(F.col("n.effective_to")))
        elif c == "batch_id":
            v = F.when(advance | ~held, F.col("n.batch_id")).otherwise(F.col("h.batch_id"))
        elif c == "ingested_at":
            v = ingested_at
        elif c == "is_current":
            last = F.when(advance, F.lit(scrape)).otherwise(F.coalesce(F.col("h.last_seen_scrape"), F.col("n.last_seen_scrape")))
            v = seen | (last >= F.lit(scrape))
        else:
            v = F.when(held, F.col("h." + c)).otherwise(F.col("n." + c))
        cols.append(v.alias(c))
    return j.select(*cols)


def as_of(history: DataFrame, when: dt.date) -> DataFrame:
    """Advisories on the page at ``when``, by first and last sighting."""
    return history.filter((F.col("first_seen_scrape") <= F.lit(when)) & (F.lit(when) <= F.col("last_seen_scrape")))


def churn(raw: DataFrame) -> DataFrame:
    """Per feed and scrape date: keys new, continuing, returning and dropped."""
    present = raw.select(F.col("source_url"), F.col("scrape_date"), closure_key().alias("k")).distinct()
    w = Window.partitionBy("source_url").orderBy("scrape_date")
    feed_dates = (present.select("source_url", "scrape_date").distinct()
                  .withColumn("prev_date", F.lag("scrape_date").over(w))
                  .withColumn("next_date", F.lead("scrape_date").over(w)))
    first_seen = present.groupBy("source_url", "k").agg(F.min("scrape_date").alias("first_date"))
    p = present.join(feed_dates, ["source_url", "scrape_date"]).join(first_seen, ["source_url", "k"])
    prev = present.select("source_url", F.col("scrape_date").alias("prev_date"), "k", F.lit(True).alias("_was"))
    flagged = p.join(prev, ["source_url", "prev_date", "k"], "left")
    is_new = F.col("scrape_date") == F.col("first_date")
    was = F.coalesce(F.col("_was"), F.lit(False))
    counts = flagged.groupBy("source_url", "scrape_date").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(is_new).alias("new_keys"),
        F.count_if(~is_new & was).alias("continuing"),
        F.count_if(~is_new & ~was).alias("returning"),
    )
    nxt = present.select("source_url", F.col("scrape_date").alias("next_date"), "k", F.lit(True).alias("_stays"))
    gone = (p.filter(F.col("next_date").isNotNull())
            .join(nxt, ["source_url", "next_date", "k"], "left")
            .filter(F.col("_stays").isNull())
            .groupBy("source_url", F.col("next_date").alias("scrape_date"))
            .agg(F.count(F.lit(1)).alias("dropped")))
    return (counts.join(gone, ["source_url", "scrape_date"], "left")
            .select("source_url", "scrape_date", "present", "new_keys", "continuing", "returning",
                    F.coalesce("dropped", F.lit(0).cast("bigint")).alias("dropped")))


def lifespans(raw: DataFrame) -> DataFrame:
    """Per advisory: exact first and last sighting, scrapes seen and scrapes missed inside the span."""
    present = raw.select(F.col("source_url"), F.col("scrape_date"), closure_key().alias("closure_bk")).distinct()
    span = present.groupBy("closure_bk").agg(
        F.min("scrape_date").alias("first_seen"), F.max("scrape_date").alias("last_seen"),
        F.count_distinct("scrape_date").alias("scrapes_seen"))
    feeds = present.select("closure_bk", "source_url").distinct()
    feed_dates = present.select("source_url", F.col("scrape_date").alias("d")).distinct()
    inside = (feeds.join(span, "closure_bk")
              .join(feed_dates, "source_url")
              .filter((F.col("d") > F.col("first_seen")) & (F.col("d") < F.col("last_seen")))
              .select("closure_bk", "d").distinct())
    seen = present.select("closure_bk", F.col("scrape_date").alias("d")).distinct()
    missed = inside.join(seen, ["closure_bk", "d"], "left_anti").groupBy("closure_bk").agg(
        F.count(F.lit(1)).alias("scrapes_missed"))
    return span.join(missed, "closure_bk", "left").select(
        "closure_bk", "first_seen", "last_seen", "scrapes_seen",
        F.coalesce("scrapes_missed", F.lit(0).cast("bigint")).alias("scrapes_missed"))


def _feed_scrapes(present: DataFrame) -> DataFrame:
    """The scrape dates of each feed with their number in order and the dates before and after."""
    order = Window.partitionBy("source_url").orderBy("scrape_date")
    return present.select("source_url", "scrape_date").distinct().select(
        "source_url", "scrape_date", F.row_number().over(order).alias("nth"),
        F.lag("scrape_date").over(order).alias("previous"), F.lead("scrape_date").over(order).alias("following"))


def validity_periods(raw: DataFrame) -> DataFrame:
    """One row per feed, advisory and unbroken run of the feed's scrapes that hold it.

    A run is what stays when the number of the scrape and the number of the sighting rise
    together, so an advisory that leaves and returns has two periods. A period ends at the
    first scrape without the advisory; it is open while the feed's last scrape has it.
    """
    present = raw.groupBy("source_url", closure_key().alias("closure_bk"), "scrape_date").agg(
        F.min(F.struct("location_name", "advisory_text")).alias("words"))
    sightings = Window.partitionBy("source_url", "closure_bk").orderBy("scrape_date")
    runs = present.join(_feed_scrapes(present), ["source_url", "scrape_date"]).withColumn(
        "run", F.col("nth") - F.row_number().over(sightings))
    periods = runs.groupBy("source_url", "closure_bk", "run").agg(
        F.min("scrape_date").alias("valid_from"), F.max_by("following", "scrape_date").alias("valid_to"),
        F.count(F.lit(1)).alias("scrapes"), F.min("words").alias("words"))
    return periods.select("source_url", "closure_bk", "valid_from", "valid_to", "scrapes",
                          F.col("valid_to").isNull().alias("is_current"), "words.location_name", "words.advisory_text")


def valid_at(periods: DataFrame, when: dt.date) -> DataFrame:
    """The periods that cover the date ``when``: what each feed held then."""
    day = F.lit(when)
    return periods.filter((F.col("valid_from") <= day) & (F.col("is_current") | (F.col("valid_to") > day)))


def revisions(raw: DataFrame, least_similarity: float = 0.6) -> DataFrame:
    """Advisories new on a page, each with the most similar one of the same place that left the page.

    Similarity is the share of distinct words that both texts have. Two texts that reach it
    share one of their first words in any fixed order, as many as may be missing from the
    other and one more; so they are joined on those, not paired with all of their section.
    """
    place = ["section_id", "location_name", "detail_label"]
    present = raw.select("source_url", "scrape_date", closure_key().alias("bk"), *place, "advisory_text").dropDuplicates(
        ["source_url", "scrape_date", "bk"])
    scrapes = _feed_scrapes(present)
    first = present.groupBy("source_url", "bk").agg(F.min("scrape_date").alias("scrape_date"))
    new = (present.join(first, ["source_url", "bk", "scrape_date"], "left_semi")
           .join(scrapes.filter(F.col("previous").isNotNull()).select("source_url", "scrape_date"), ["source_url", "scrape_date"]))
    following = (present.join(scrapes.filter(F.col("following").isNotNull()).select("source_url", "scrape_date", "following"),
                              ["source_url", "scrape_date"]).drop("scrape_date").withColumnRenamed("following", "scrape_date"))
    gone = following.join(present.select("source_url", "scrape_date", "bk"), ["source_url", "scrape_date", "bk"], "left_anti")

    def worded(rows: DataFrame, side: str) -> DataFrame:
        words = F.array_distinct(F.regexp_extract_all(F.lower("advisory_text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
        rarest = F.array_sort(F.transform(words, lambda w: F.struct((-F.length(w)).alias("n"), w.alias("w"))))
        telling = F.size("words") - F.ceil(F.size("words") * F.lit(least_similarity) - 1e-9) + 1
        return (rows.withColumn("words", F.transform(rarest, lambda w: w["w"]))
                .select("source_url", "scrape_date", F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in place]).alias("place"),
                        F.struct("bk", "advisory_text", "words", *place).alias(side),
                        F.explode(F.slice("words", F.lit(1), telling.cast("int"))).alias("word")))

    pairs = worded(new, "new").join(worded(gone, "old"), ["source_url", "scrape_date", "place", "word"]).drop("word", "place").distinct()
    same_place = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in place]
    both = F.size(F.array_intersect("new.words", "old.words"))
    either = F.size("new.words") + F.size("old.words") - both
    likeliest = F.min_by(F.struct("similarity", "old"), F.struct(-F.col("similarity"), F.col("old.bk")))
    return (pairs.filter(same_place[0] & same_place[1] & same_place[2]).withColumn("similarity", both / either)
            .filter(F.col("similarity") >= least_similarity)
            .groupBy("source_url", "scrape_date", F.col("new.bk").alias("new_closure_bk"))
            .agg(F.first("new.advisory_text").alias("new_text"), likeliest.alias("best"))
            .select("source_url", "scrape_date", "new_closure_bk", F.col("best.old.bk").alias("old_closure_bk"), "best.similarity",
                    F.col("best.old.advisory_text").alias("old_text"), "new_text"))
