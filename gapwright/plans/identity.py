"""Entity resolution for schools across the rankings, the profiles and the school list.

Spellings are first normalized for case, accents, punctuation, a leading article and abbreviations.
Normalized names connected by a chain of single-character edits then resolve to the same school,
unless the data shows they are distinct: they contain different numerals, they are confirmed in
different countries, or they repeatedly co-occur in the same ranking edition.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwright.functions.text import has_text, loose_name_key, name_key
from gapwright.operators.frequency import modes, mode_aggregates
from gapwright.operators.graph import assign_node_ids, with_connected_components
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import union_tables
from gapwright.operators.spelling import nearest_names, one_edit_edges
from gapwright.plans.countries import resolve_alias_chains
from gapwright.plans.schools import SCHOOL_NAME_COLUMNS
from gapwright.session import run_concurrently
from gapwright.sources.catalog import COUNTRY_ALIASES, SCHOOL_PROFILES
from gapwright.sources.datasets import load_all
from gapwright.storage.workspace import materialize

# Maps abbreviations in school names (without the trailing period) to their expansions.
ABBREVIATIONS = {
    "acad": "academy",
    "coll": "college",
    "inst": "institute",
    "technol": "technology",
    "univ": "university",
}

# Rows needed to confirm a name's country. They must also be a majority of its rows with a country.
MIN_ROWS_TO_CONFIRM = 3

# A name is a separate school if it co-occurs with a more frequent one in this many editions.
MIN_SHARED_EDITIONS = 3

# Matches digit sequences and standalone Roman numerals up to 39.
_NUMERAL_PATTERN = r"[0-9]+|(?<![^ ])(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3})(?![^ ])"


def school_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a school to one school_id, with its canonical name and country."""
    sources = (*SCHOOL_NAME_COLUMNS, (SCHOOL_PROFILES, "university_name"))
    tables = load_all(
        spark, data_dir, (COUNTRY_ALIASES, *(dataset for dataset, _ in sources))
    )
    mentions = union_tables(
        tables[dataset.name].select(
            F.col(column).alias("spelling"),
            *(
                (F.col(name) if name in dataset.types else F.lit(None)).alias(name)
                for name in ("country", "year")
            ),
            F.lit(dataset.name).alias("ranking"),
        )
        for dataset, column in sources
    )
    return resolve_schools(mentions, tables[COUNTRY_ALIASES.name])


def resolve_schools(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve (spelling, country, ranking, year) mentions to schools, applying country aliases.

    Returns one row per raw spelling, so the result can be joined back to any ranking. n_rows is the
    spelling's mention count. school_name is the most frequent of the school's n_spellings
    spellings, and country_key is the most frequent of its n_countries countries. school_id is a
    hash of the earliest listed normalized name, so it stays stable as later editions are added.
    """
    numerals = F.regexp_extract_all(
        loose_name_key("spelling"), F.lit(_NUMERAL_PATTERN), 0
    )
    edition = F.when(F.isnotnull("year"), F.xxhash64("ranking", "year"))
    counts = (
        mentions.filter(has_text("spelling"))
        .groupBy("spelling", "country")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.collect_set(edition).alias("editions"),
        )
        .withColumns(
            {
                "name": normalize_school_name("spelling"),
                "alias_key": name_key("country"),
            }
        )
        .withColumn("numerals", F.concat_ws(" ", numerals))
    )
    counts, alias_lookup = run_concurrently(
        mentions.sparkSession,
        partial(materialize, counts.drop("country")),
        lambda: Lookup(
            resolve_alias_chains(aliases).select("alias_key", "country_key"),
            ["alias_key"],
        ),
    )
    with_country = alias_lookup.attach_for_reuse(counts)
    mention_counts = with_country.withColumn(
        "country_key", F.coalesce("country_key", "alias_key")
    )
    remapped = _assign_forms_to_schools(mention_counts).filter(
        F.col("school") != F.col("name")
    )
    assigned = Lookup(remapped, ["name"]).attach(mention_counts)
    return _build_spelling_lookup(
        assigned.withColumn("school", F.coalesce("school", "name"))
    )


def normalize_school_name(column: str) -> Column:
    """Fold case, strip accents, punctuation and a leading article, and expand abbreviations.

    Spaces are also removed, as a typo next to punctuation would otherwise count as two edits.
    """
    normalized = F.regexp_replace(loose_name_key(column), r"\Athe ", "")
    for abbreviation, expansion in ABBREVIATIONS.items():
        normalized = F.regexp_replace(normalized, rf"\b{abbreviation}\b", expansion)
    return F.coalesce(F.replace(normalized, F.lit(" ")), name_key(column))


def _build_spelling_lookup(mention_counts: DataFrame) -> DataFrame:
    """Return one row per spelling with its school's id, canonical name and country, in one shuffle.

    The input is already aggregated by spelling and country, so window partitions stay small.
    """
    school_window = Window.partitionBy("school")
    by_country = school_window.orderBy(F.asc_nulls_last("country_key"))
    same_country = by_country.rangeBetween(Window.currentRow, Window.currentRow)
    with_country_counts = mention_counts.withColumns(
        {
            "n_votes": F.sum("n_rows").over(same_country),
            "country_no": F.when(
                F.isnotnull("country_key"), F.dense_rank().over(by_country)
            ),
        }
    )
    country_mode, mode_count = mode_aggregates("country_key", "n_votes")
    spellings = with_country_counts.groupBy("school", "spelling", "name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_year").alias("first_year"),
        country_mode.alias("country_key"),
        mode_count.alias("n_votes"),
        F.max("country_no").alias("country_no"),
    )

    def first_by(column: str, *order_by: Column) -> Column:
        return F.min(F.struct(*order_by, column)).over(school_window)[column]

    # The school list and the profiles have no year, so they sort last.
    earliest_name = first_by("name", F.isnull("first_year"), F.col("first_year"))
    return spellings.select(
        "spelling",
        "n_rows",
        F.md5(earliest_name).alias("school_id"),
        F.trim(first_by("spelling", -F.col("n_rows"))).alias("school_name"),
        F.count("*").over(school_window).alias("n_spellings"),
        first_by("country_key", -F.col("n_votes")).alias("country_key"),
        F.coalesce(F.max("country_no").over(school_window), F.lit(0))
        .cast("bigint")
        .alias("n_countries"),
    )


def _assign_forms_to_schools(mention_counts: DataFrame) -> DataFrame:
    """Map names to schools by splitting typo clusters on numerals, country and co-occurrence.

    A name without a confirmed country takes its cluster's most frequent confirmed country. A name
    with no single-edit neighbor is its own school and is omitted from the result.
    """
    support = F.col("n_mode")
    is_confirmed = (support >= MIN_ROWS_TO_CONFIRM) & (2 * support > F.col("n_known"))
    name_countries = modes(
        mention_counts, "country_key", ["name"], weight="n_rows"
    ).select("name", "n_rows", F.when(is_confirmed, F.col("mode")).alias("home"))
    numerals_mode, _ = mode_aggregates("numerals", "n_rows")
    attributes = mention_counts.groupBy("name").agg(
        numerals_mode.alias("numerals"), _collect_distinct_editions().alias("editions")
    )
    nodes = assign_node_ids(name_countries.join(attributes, "name"))
    keys = ["component", "numerals"]
    edges = materialize(one_edit_edges(nodes))
    linked_nodes = Lookup(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct(), ["node"]
    )
    clustered = with_connected_components(
        materialize(linked_nodes.matched(nodes)), edges
    )
    cluster_countries = modes(clustered, "home", keys, weight="n_rows")
    with_country = Lookup(
        cluster_countries.select(*keys, "mode"), keys
    ).attach_for_reuse(clustered)
    family = F.concat_ws(":", *keys, F.coalesce("home", "mode"))
    return _split_sibling_schools(
        with_country.select("name", "n_rows", "editions", family.alias("family"))
    )


def _collect_distinct_editions() -> Column:
    return F.array_distinct(F.flatten(F.collect_set("editions")))


def _split_sibling_schools(names: DataFrame) -> DataFrame:
    """Map each name to the nearest canonical name in its family, or else to the most frequent one.

    A family is a group of names sharing a typo cluster, numerals and country. Its canonical names
    are its most frequent name and any that repeatedly share an edition with a more frequent one.
    """
    top_name, _ = mode_aggregates("name", "n_rows")
    # A family can only contain multiple schools if its names co-occur in enough editions.
    n_cooccurrences = F.sum(F.size("editions")) - F.size(_collect_distinct_editions())
    families = names.groupBy("family").agg(
        top_name.alias("first"),
        (n_cooccurrences >= MIN_SHARED_EDITIONS).alias("may_divide"),
    )
    enriched = Lookup(families, ["family"]).attach_for_reuse(names)
    listings = enriched.filter("may_divide").select(
        "name", "n_rows", "family", F.explode("editions").alias("edition")
    )
    edition_stats = listings.groupBy("family", "edition").agg(
        top_name.alias("best"), F.count("*").alias("n_forms")
    )
    with_top_name = Lookup(
        edition_stats.filter("n_forms > 1"), ["family", "edition"]
    ).attach(listings)
    cooccurrences = (
        with_top_name.filter(F.col("name") != F.col("best"))
        .groupBy("name", "family")
        .count()
    )
    siblings = materialize(
        cooccurrences.filter(f"count >= {MIN_SHARED_EDITIONS}").drop("count")
    )
    if siblings.isEmpty():
        return enriched.select("name", F.col("first").alias("school"))

    to_split = materialize(
        enriched.join(siblings.select("family"), "family", "left_semi")
    )
    canonical = (
        to_split.filter("name = first").select(*siblings.columns).union(siblings)
    )
    nearest = nearest_names(to_split, canonical).join(
        canonical.toDF("nearest", "family"), "nearest"
    )
    assigned = enriched.join(nearest, ["name", "family"], "left")
    return assigned.select("name", F.coalesce("nearest", "first").alias("school"))
