"""Entity resolution for artists: group stored names and credit lines into canonically named acts.

The simple main-artist rule has three failure modes: it truncates ``Ann Withers`` to ``Ann``, it
leaves ``Ann x Bo`` and ``AnnAndBo`` unsplit, and it stores ``ANN`` and ``Annn`` separately from
``Ann``. Resolution has four steps:

1. Normalize each text to a whole-word key that ignores case, accents, spacing and featured artists.
2. Assign each stored name the key of the full name under which most of its songs are credited. It
   is rekeyed rather than linked, so a truncated name never merges different acts that share it as a
   prefix.
3. Add edges between keys where there is evidence: a search result, a typo with a shared song, or a
   known act followed by a featured artist. String similarity alone never creates an edge.
4. Treat each connected component as an act. Its canonical name is the search service's correction,
   or else the name credited on the most songs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    ltrim,
    max_by,
    nullif,
    regexp_replace,
    replace,
    right,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from chartlab.functions.barrier import optimizer_barrier
from chartlab.functions.credits import main_artist
from chartlab.functions.text import fold_title, normalize_whitespace, strip_accents
from chartlab.operators.components import connected_components
from chartlab.operators.joins import join_aggregate
from chartlab.operators.picking import last_per_key
from chartlab.operators.spelling import find_one_edit_pairs
from chartlab.plans.lookups import with_search_key
from chartlab.runtime import run_in_parallel, materialize
from chartlab.schemas import ARTISTS, CHART_ENTRIES, SEARCH_RESPONSES, SONGS
from chartlab.sources.responses import parse_search_hits
from chartlab.sources.store import with_artist_name
from chartlab.sources.tables import read_tables

# Tokens that may separate two acts, but may also be part of one act's name or of a word in it.
# Cleaning truncates a name at all of them except the first two.
UNSPLIT_SEPARATORS = ("x", "and")
AMBIGUOUS_SEPARATORS = (*UNSPLIT_SEPARATORS, ",", "with", "feat")

# Tokens that always separate two acts. A separator word followed by more letters in the same case
# is treated as part of a name.
_UNAMBIGUOUS_SEPARATOR = r"(?i:feat(?:uring|\.))|(?:[Ff]eat|[Ww]ith)(?!\p{Ll})|(?:FEAT|WITH)(?!\p{Lu}(?!\p{Ll}))|[&/:]"

# A leading or trailing separator in a lowercased name, which cleaning replaces with "&".
_OUTER_SEPARATOR = (
    r"\A(?:featuring|feat\.?|with|[,/])|(?:featuring|feat\.?|with|[,/])\z"
)


def extract_lead_act(credit: Column) -> Column:
    """Strip unambiguous featured artists from a credit line.

    Unlike ``main_artist``, this never splits in the middle of a word.
    """
    text = ltrim(normalize_whitespace(credit), lit(": "))
    return btrim(
        regexp_replace(text, f"(?<=.)(?>{_UNAMBIGUOUS_SEPARATOR}).+", ""), lit(": ")
    )


def identity_key(text: Column) -> Column:
    """Build a normalized key shared by a name, its variants and credit lines that list it first."""
    lead_act = regexp_replace(lower(extract_lead_act(text)), _OUTER_SEPARATOR, "&")
    return replace(strip_accents(lead_act), lit(" "))


def get_credit_mentions(entries: DataFrame) -> DataFrame:
    """Return each credit line (``text``) and normalized ``title``, with ``key`` and ``cut_key``.

    ``cut_key`` is the key of the possibly truncated name under which cleaning stores the songs.
    """
    credit_lines = (
        entries.select("raw_artist", "title").dropna(subset="raw_artist").distinct()
    )
    return _with_identity_keys(
        credit_lines.select(col("raw_artist").alias("text"), _normalized_title())
    )


def get_search_mentions(
    artists: DataFrame, songs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Like ``get_credit_mentions``, for the first artist in each stored song's search result.

    ``asked`` is the key of the stored name. Hits whose title does not start with the queried title
    are different recordings and are dropped.
    """
    lead_name = get("artist_names", 0).alias("text")
    hits = (
        parse_search_hits(responses)
        .select("query", "track_name", lead_name)
        .dropna()
        .distinct()
    )
    matched_hits = (
        with_search_key(songs, artists)
        .join(hits, "query")
        .filter(lower("track_name").startswith(lower("title")))
        .select("artist", "text", _normalized_title())
        .distinct()
    )
    return _with_identity_keys(matched_hits).withColumn(
        "asked", identity_key(col("artist"))
    )


def get_stored_mentions(
    artists: DataFrame, songs: DataFrame, song_credits: DataFrame
) -> DataFrame:
    """Return each stored name (``text``) and ``title``, with its ``spelling`` and resolved ``key``.

    Among the keys that cleaning truncates to this name, ``key`` is the one credited with the most
    of the name's songs in ``song_credits``. If no songs match, it falls back to the name's own key.
    """
    artist_titles = with_artist_name(songs, artists).select(
        col("artist").alias("text"), _normalized_title()
    )
    stored = artist_titles.union(artists.select("name", lit(None)))
    stored = materialize(stored.withColumn("spelling", identity_key(col("text"))))
    song_counts = (
        song_credits.withColumnRenamed("cut_key", "spelling")
        .join(stored, ["spelling", "title"], "left_semi")
        .groupBy("spelling", "key")
        .agg(count_distinct("title").alias("songs"))
        .withColumn("is_own", col("key") == col("spelling"))
    )
    full_name_keys = last_per_key(song_counts, ["spelling"], ["songs", "is_own", "key"])
    return join_aggregate(stored, full_name_keys, ["spelling"], "left").select(
        "text", "title", "spelling", coalesce("key", "spelling").alias("key")
    )


def build_search_edges(search_mentions: DataFrame, mentions: DataFrame) -> DataFrame:
    """Link a stored name to a different name that search returns for the majority of its songs.

    A single song could be a cover version, so an edge requires at least two songs, or names at edit
    distance 1.
    """
    match_counts = search_mentions.groupBy(
        "asked", struct("key", "cut_key").alias("named")
    ).count()
    top_matches = match_counts.groupBy(col("asked").alias("spelling")).agg(
        max_by("named", "count").alias("named"),
        F.max("count").alias("songs"),
        F.sum("count").alias("all_songs"),
    )
    edit_distance = levenshtein("spelling", "named.cut_key", 1)
    has_evidence = (edit_distance == 1) | (edit_distance != 0) & (col("songs") >= 2)
    has_majority = 2 * col("songs") > col("all_songs")
    stored_keys = (
        mentions.filter(col("source") == "stored_name")
        .select("spelling", "key")
        .distinct()
    )
    accepted_matches = top_matches.filter(has_majority & has_evidence)
    return accepted_matches.join(stored_keys, "spelling").select(
        "key", col("named.key").alias("named_key")
    )


def build_typo_edges(mentions: DataFrame) -> DataFrame:
    """Link keys whose spellings are one edit apart and that share a title."""
    spellings = (
        mentions.select(xxhash64("spelling"), "spelling").distinct().toDF("id", "text")
    )
    titles = mentions.select("spelling", "title", "key").dropna().distinct()
    return (
        find_one_edit_pairs(spellings)
        .join(titles.toDF("text_a", "title", "key_a"), "text_a")
        .join(titles.toDF("text_b", "title", "key_b"), ["text_b", "title"])
        .select("key_a", "key_b")
    )


def build_featured_artist_edges(
    mentions: DataFrame, search_mentions: DataFrame, song_credits: DataFrame
) -> DataFrame:
    """Link a key of the form *act, separator, featured artist* to the longest matching act.

    Either the act must be credited alone for the same song in ``song_credits``, or the separator
    must be a standalone token and the featured artist a known act too. A name returned by the
    search service is a single act, such as a duo, and is never split. A stored song also counts as
    evidence, unless cleaning truncates at that separator and so may itself have assigned the song
    to the act.
    """
    texts = materialize(mentions.select("text", "spelling").distinct())
    credited_name = substring_index(col("part"), ",", 1)
    known_acts = (
        texts.select(explode(split("text", _UNAMBIGUOUS_SEPARATOR)).alias("part"))
        .distinct()
        .select(identity_key(credited_name))
        .union(texts.select("spelling"))
        .distinct()
    )
    lead_acts = texts.select(
        extract_lead_act(col("text")).alias("lead"), col("spelling").alias("key")
    )
    splits = materialize(
        _candidate_credit_splits(
            lead_acts.distinct().join(search_mentions, "key", "left_anti")
        )
    )
    known_act_splits = (
        splits.filter("stands_out")
        .join(texts.select(col("spelling").alias("act")), "act", "left_semi")
        .join(known_acts.toDF("guest"), "guest", "left_semi")
    )
    split_titles = splits.join(mentions.select("key", "title").distinct(), "key")
    act_title_cols = col("key").alias("act"), "title"
    same_song_splits = split_titles.join(
        song_credits.select(*act_title_cols), ["act", "title"], "left_semi"
    ).union(
        split_titles.filter("is_uncut").join(
            mentions.select(*act_title_cols), ["act", "title"], "left_semi"
        )
    )
    confirmed_splits = known_act_splits.select("key", "act").union(
        same_song_splits.select("key", "act")
    )
    return last_per_key(confirmed_splits, ["key"], ["act"])


def resolve_artist_identities(
    artists: DataFrame, songs: DataFrame, entries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Map each stored name and credit line to the ``act_id`` and ``act_name`` of its lead act."""
    credit_mentions, search_mentions = run_in_parallel(
        artists.sparkSession,
        lambda: materialize(get_credit_mentions(entries)),
        lambda: materialize(get_search_mentions(artists, songs, responses)),
    )
    song_credits = credit_mentions.unionByName(
        search_mentions.select(*credit_mentions.columns)
    )
    stored_mentions = get_stored_mentions(artists, songs, song_credits).withColumn(
        "source", lit("stored_name")
    )
    credit_lines = credit_mentions.withColumns(
        {"spelling": col("key"), "source": lit("credit_line")}
    )
    mentions = materialize(stored_mentions.unionByName(credit_lines.drop("cut_key")))

    components = materialize(
        connected_components(
            _build_identity_edges(mentions, search_mentions, song_credits)
        )
    )
    song_counts = mentions.groupBy("source", "text", "key").agg(
        count("title").alias("songs")
    )
    resolved_mentions = _with_act_id(song_counts, components)
    return join_aggregate(
        resolved_mentions,
        _select_canonical_names(
            resolved_mentions, _with_act_id(search_mentions, components)
        ),
        ["act_id"],
    ).select("source", "text", "act_id", "act_name", "songs")


def resolve_artist_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored names and credit lines by act, restoring names that cleaning corrupted."""
    tables = read_tables(
        spark, data_dir, ARTISTS, SONGS, CHART_ENTRIES, SEARCH_RESPONSES
    )
    return resolve_artist_identities(*tables)


def _normalized_title() -> Column:
    return nullif(fold_title(col("title")), lit("")).alias("title")


def _with_identity_keys(df: DataFrame) -> DataFrame:
    text = col("text")
    main_artist_df = df.withColumn("cut_key", optimizer_barrier(main_artist(text)))
    return main_artist_df.withColumns(
        {"key": identity_key(text), "cut_key": identity_key(col("cut_key"))}
    )


def _candidate_credit_splits(lead_acts: DataFrame) -> DataFrame:
    """Enumerate the splits of ``lead`` into keys for an ``act`` and its first featured ``guest``.

    ``stands_out`` is true if the separator is a comma, or is delimited by spaces or a case change.
    """
    lead = col("lead")
    position = col("place")
    separator = col("joiner")
    before = left(lead, position)
    after = substr(lead, position + length(separator) + 1)
    adjacent_chars = concat(right(before, lit(1)), left(after, lit(1)))
    return (
        lead_acts.withColumn("joiner", explode(lit(list(AMBIGUOUS_SEPARATORS))))
        .filter(lower(lead).contains(separator))
        .withColumn("place", explode(sequence(lit(1), length(lead))))
        .filter(
            (lower(substr(lead, position + 1, length(separator))) == separator)
            & (after != "")
        )
        .select(
            "key",
            identity_key(before).alias("act"),
            identity_key(substring_index(after, ",", 1)).alias("guest"),
            ((separator == ",") | adjacent_chars.rlike(r"  |\P{Lu}\p{Lu}")).alias(
                "stands_out"
            ),
            separator.isin(*UNSPLIT_SEPARATORS).alias("is_uncut"),
        )
    )


def _build_identity_edges(
    mentions: DataFrame, search_mentions: DataFrame, song_credits: DataFrame
) -> DataFrame:
    search_edges, typo_edges, featured_artist_edges = run_in_parallel(
        mentions.sparkSession,
        lambda: materialize(build_search_edges(search_mentions, mentions)),
        lambda: materialize(build_typo_edges(mentions)),
        lambda: materialize(
            build_featured_artist_edges(mentions, search_mentions, song_credits)
        ),
    )
    edges = (
        search_edges.union(typo_edges)
        .union(featured_artist_edges)
        .toDF("source", "target")
    )
    return edges.filter(
        (col("source") != col("target")) & (least("source", "target") != "")
    )


def _with_act_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``act_id``, the smallest key in the component. A key without edges is its own act."""
    key_components = components.select(col("node").alias("key"), "component")
    return df.join(key_components, "key", "left").withColumn(
        "act_id", coalesce("component", "key")
    )


def _select_canonical_names(
    resolved_mentions: DataFrame, search_mentions: DataFrame
) -> DataFrame:
    """Select each act's canonical name by source priority (``trust``), then by song count.

    Corrections from the search service rank highest. A search result identical to the stored name
    ranks the same as a credit line. Next come stored names, which may be truncated, and last are
    texts that still include a featured artist.
    """
    is_credit = col("source") == "credit_line"
    featured_prefixes = [
        concat("act_id", lit(separator)) for separator in AMBIGUOUS_SEPARATORS
    ]
    has_featured_artist = greatest(
        *(col("key").startswith(prefix) for prefix in featured_prefixes)
    )
    search_priority = when(col("text") != col("artist"), 3).otherwise(2)
    search_candidates = search_mentions.select(
        "act_id", "text", search_priority, lit(1)
    )
    candidates = search_candidates.toDF("act_id", "name", "trust", "songs").union(
        resolved_mentions.select(
            "act_id",
            when(is_credit, extract_lead_act(col("text"))).otherwise(col("text")),
            when(has_featured_artist, 0).when(is_credit, 2).otherwise(1),
            "songs",
        )
    )
    song_counts = candidates.groupBy("act_id", "name", "trust").agg(
        F.sum("songs").alias("songs")
    )
    canonical_names = last_per_key(song_counts, ["act_id"], ["trust", "songs", "name"])
    return canonical_names.select("act_id", col("name").alias("act_name"))
