"""Member numbers that belong to one person."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook import operators as ops
from duesbook.functions.text import clean_text, comparable, empty_to_null
from duesbook.operators.graphs import connected_components, resolve_pointer_chains
from duesbook.operators.similarity import find_similar_texts
from duesbook.plans.ledger.payments import with_payment_totals
from duesbook.plans.register.cleaning import valid_members
from duesbook.plans.upkeep.register import MERGE, get_latest_changes
from duesbook.runtime import materialize, shuffle_partitions

MAX_NAME_EDITS = 2
# Namesakes with one birth date are paired in tiles of about this many, which bounds the pairs of one join key.
TILE_MEMBERS = 256
_MATCH_ATTRIBUTES = ["last_name", "birth_date", "address"]


def resolve_merges(changes: DataFrame, payments: DataFrame) -> DataFrame:
    """For each retired number, the one that survives its chain of merges, and the payments to move there."""
    merges = changes.filter(
        (F.col("change_type") == MERGE) & (F.col("merged_into") != F.col("member_id"))
    )
    pointers = get_latest_changes(merges, "merged_into").withColumnsRenamed(
        {"member_id": "node", "merged_into": "target"}
    )
    resolved = resolve_pointer_chains(pointers).select(
        F.col("node").alias("member_id"),
        F.col("final").alias("final_id"),
        F.col("hops").cast("int"),
        F.col("final").isNull().alias("looped"),
    )
    return with_payment_totals(resolved, payments)


def cluster_duplicate_members(members: DataFrame, as_of: date) -> DataFrame:
    """Clusters of valid members linked by a first name and two of last name, birth date and address.

    Those who agree in the same way are all linked to the lowest of them, which connects them without pairs.
    """
    names = {
        name: empty_to_null(clean_text(name))
        for name in ("first_name", "last_name", "street")
    }
    address = F.when(
        F.col("street").isNotNull() & F.col("postcode").isNotNull(),
        F.struct("street", "postcode"),
    )
    people = (
        valid_members(members, as_of, *names, "postcode")
        .withColumns(names)
        .withColumn("address", address)
    )
    people = materialize(
        ops.known_rows(people, "first_name").select(
            "member_id", "first_name", *_MATCH_ATTRIBUTES
        )
    )

    agreements = F.array(
        *[_match_key(*pair) for pair in combinations(_MATCH_ATTRIBUTES, 2)]
    )
    keyed = ops.known_rows(
        people.select("member_id", F.explode(agreements).alias("agreement"))
    )
    # Nearly everyone agrees with nobody, and a hash shows that without comparing any text.
    hashed = keyed.withColumn("hash", F.xxhash64("agreement"))
    keyed = materialize(
        ops.rows_with_keys(
            hashed, "hash", materialize(ops.repeated_keys(hashed, "hash"))
        )
    )
    groups = keyed.groupBy("agreement").agg(
        F.min("member_id").alias("lowest"), F.count("*").alias("size")
    )
    links = ops.lookup_join(keyed, groups.filter(F.col("size") > 1), "agreement")
    clusters = connected_components(
        links.select(F.col("member_id").alias("a"), F.col("lowest").alias("b"))
    )
    clusters = clusters.toDF("member_id", "cluster_id")
    return ops.lookup_join(
        clusters, ops.key_counts(clusters, "cluster_id", "cluster_size"), "cluster_id"
    )


def _match_key(first: str, second: str) -> Column:
    """What two members share if they agree in their first name and these traits; null if one is unknown."""
    traits = [
        F.when(F.lit(name in (first, second)), F.col(name)).alias(name)
        for name in _MATCH_ATTRIBUTES
    ]
    return F.when(
        F.col(first).isNotNull() & F.col(second).isNotNull(),
        F.struct("first_name", *traits),
    )


def find_similar_members(
    members: DataFrame, as_of: date, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Every pair of valid members with one birth date whose whole names are within ``max_edits``."""
    name = F.concat(
        empty_to_null(comparable("first_name")), empty_to_null(comparable("last_name"))
    )
    named = valid_members(members, as_of, "first_name", "last_name").withColumn(
        "name", name
    )
    people = ops.known_rows(
        materialize(named.select("member_id", "birth_date", "name")), "name"
    )
    names = materialize(ops.key_counts(people, ["birth_date", "name"]))
    tiles = names.select(
        "birth_date", "name", F.ceil(F.col("row_count") / TILE_MEMBERS).alias("tiles")
    )
    crowded = materialize(tiles.filter(F.col("tiles") > 1))

    def with_tile_count(rows: DataFrame, text: str) -> DataFrame:
        counts = crowded.withColumnRenamed("name", text)
        return ops.lookup_join(rows, counts, ["birth_date", text], "left").fillna(
            1, ["tiles"]
        )

    namesakes = names.filter(F.col("row_count") > 1).select(
        "birth_date", "name", "name", F.lit(0)
    )
    tile_pairs = find_similar_texts(names, ["birth_date"], "name", max_edits).union(
        namesakes
    )
    for side in "ab":
        every_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        tile_pairs = (
            with_tile_count(tile_pairs, f"text_{side}")
            .withColumn(f"tile_{side}", every_tile)
            .drop("tiles")
        )
    tile_pairs = materialize(tile_pairs)
    tiled = with_tile_count(people, "name").withColumn(
        "tiles", F.pmod(F.xxhash64("member_id"), "tiles")
    )

    def members_of(side: str, number: str) -> DataFrame:
        """The count of partitions is fixed, since Spark would merge them by their input and not by their pairs."""
        key = ["birth_date", f"text_{side}", f"tile_{side}"]
        placed = ops.lookup_join(tiled.toDF(number, *key), tile_pairs, key)
        return placed.repartition(
            shuffle_partitions(members.sparkSession), *tile_pairs.columns
        )

    pairs = members_of("a", "one").join(
        members_of("b", "other").hint("shuffle_hash"), tile_pairs.columns
    )
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("member_id_a"),
        F.greatest("one", "other").alias("member_id_b"),
        "birth_date",
        "distance",
    )
