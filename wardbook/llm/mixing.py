"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.frames import PassthroughFrame, steps
from wardbook.llm.identical_rows import salted_join, with_duplicate_index, with_row_id
from wardbook.operators.sequences import with_preceding_totals
from wardbook.operators.skew import broadcast_if_small
from wardbook.sources.files import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_BANDS_PER_DOUBLING = 2
_RANK_BUCKETS_PER_DOUBLING = (1, 2**9)
_STRATUM_KEY = ["source", "band"]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_copies: int = 3,
    length_bias: float = 1.0,
    seed: int = 0,
    size_column: str = "size",
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Decide how many ``copies`` of each document make the sources' sizes follow their ``weights``.

    ``weights`` are by source name, with 0 for any other, or a pattern that repeats over the sources in code-point
    order, null last. The sources divide ``share`` of all sizes by weight. No target exceeds ``most_copies`` times its
    source, and what is cut off goes to the others by weight. Also adds ``source_size``, the source's ``target`` and
    ``taken``, which is the size times the copies.

    Every document first gets the whole copies that its source's target allows. For the rest it has a chance that
    grows with its size to the power ``length_bias``, and one whose chance reaches 1 gets that copy for certain. The
    others are ranked by random odds divided by their inclusion odds, and the first ``n`` are taken. That is done in
    bands of similar size, each with its ``n`` fixed beforehand, so that a source lands close to its target. The draws
    are hashes of ``seed`` and id: reruns agree, however the input is partitioned. Only ids and sizes are shuffled, to
    find the last rank that each band takes; the documents are then compared with it where they lie.

    A null source is a source of its own. A null or negative size is 0, and such a document gets only whole copies. No
    document is cut, however long. Ids may be null or repeat; rows equal in id, source and size tie, and as many of
    them are taken as the sample has room for. An empty table gives an empty result. Other columns pass through unless
    they are named like a result.
    """
    if share < 0 or most_copies < 1 or length_bias < 0:
        raise ValueError(
            "share and length_bias must not be negative, and most_copies must be at least 1"
        )
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    source = _source_key(F.col(source_column))
    carrier = PassthroughFrame(
        docs, source=source, size=size, id=F.xxhash64(F.lit(seed), id_column, source)
    )
    appeal = F.when(F.col("size") > 0, F.pow("size", F.lit(length_bias))).otherwise(0.0)
    by_size = {
        "appeal": appeal,
        "band": F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("size") + 1)),
    }
    # Passing the size through a generator keeps joins from computing it again for their null checks.
    rows = carrier.rows.withColumn("size", F.explode(F.array("size"))).withColumns(
        by_size
    )
    with steps(docs.sparkSession) as stage:
        entrants = stage(rows.select("source", "size", "id")).withColumns(by_size)
        profile = stage(entrants.groupBy(*_STRATUM_KEY, "size", "appeal").count())
        strata = stage(
            _compute_sample_sizes(
                profile, _compute_targets(profile, weights, share, most_copies)
            )
        )
        strata = materialize(
            strata.join(
                _find_rank_cutoffs(_with_sampling_rank(entrants, strata)),
                _STRATUM_KEY,
                "left",
            )
        )
    drawn = _with_copies(rows, strata)
    return carrier.deliver(
        drawn, "source_size", "target", "copies", taken=F.col("size") * F.col("copies")
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as it has ``copies``, with its ``copy`` number from 1."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _source_key(source: Column) -> Column:
    """A name that is never null and sorts like the source, null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        named = (
            F.when(F.col("source") == _source_key(F.lit(name)), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*named, F.lit(0.0))
    place = F.row_number().over(Window.orderBy("source")) - 1
    return F.lit([float(value) for value in weights])[place % len(weights)]


def _compute_targets(
    profile: DataFrame, weights: Weights, share: float, most_copies: int
) -> DataFrame:
    """Each source's size, ``target`` and ``whole`` copies. The windows see one row per source.

    Sources fill up in the order of their cap per weight. Each prefix of that order, taken as full, implies a size per
    weight for the rest, and resharing the excess until none is left ends at the greatest of those.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = most_copies * F.col("source_size")
    everything = Window.partitionBy()
    filling = everything.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    in_full_sources = F.sum(cap).over(filling) - cap
    weight_left = F.sum(weight).over(everything) - F.sum(weight).over(filling) + weight
    level = F.when(
        weight > 0,
        (share * F.sum(size).over(everything) - in_full_sources) / weight_left,
    )
    return (
        profile.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .withColumn("weight", _source_weight(weights))
        .withColumn("level", F.zeroifnull(level))
        .withColumn("target", F.least(F.max("level").over(everything) * weight, cap))
        .withColumn("whole", F.floor(F.zeroifnull(F.try_divide("target", size))))
        .select("source", "source_size", "target", "whole")
    )


def _compute_sample_sizes(profile: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and band: the ``slope`` from appeal to chance, and the ``sample_size``.

    The slope makes the expected size equal what the whole copies leave of the target; as with the targets, it is the
    greatest over all choices of which documents are certain. Sample sizes are rounded cumulatively from the longest
    band down, so that a band's rounding is made up by the next. The windows see one row per distinct size.
    """
    words = F.col("size") * F.col("count")
    source = Window.partitionBy("source")
    in_longer = F.sum(words).over(source.orderBy(F.desc("size"))) - words
    left = F.col("target") - F.col("whole") * F.col("source_size") - in_longer
    slope = F.try_divide(
        left, F.sum(words * F.col("appeal")).over(source.orderBy("size"))
    )
    chance = F.col("slope") * F.col("appeal")
    so_far = F.sum("expected").over(source.orderBy(F.desc("band")))
    return (
        profile.join(targets, "source")
        .withColumn("slope", F.zeroifnull(slope))
        .withColumn("slope", F.max("slope").over(source))
        .groupBy(*targets.columns, "slope", "band")
        .agg(
            F.sum(F.when(chance < 1, chance * F.col("count")).otherwise(0)).alias(
                "expected"
            )
        )
        .withColumn(
            "sample_size", F.round(so_far) - F.round(so_far - F.col("expected"))
        )
    )


def _with_sampling_rank(rows: DataFrame, strata: DataFrame) -> DataFrame:
    """Add the stratum's columns, the row's ``chance`` and, unless that is 0 or certain, its ``rank``."""
    chance = F.col("slope") * F.col("appeal")
    draw = F.xxhash64("id", "size")
    uniform = (F.shiftrightunsigned(draw, 12) + 0.5) / 2**52
    odds_ratio = uniform / (1 - uniform) / (chance / (1 - chance))
    rank = F.when(
        (chance > 0) & (chance < 1),
        F.struct(odds_ratio.alias("ratio"), draw.alias("draw")),
    )
    return salted_join(rows, broadcast_if_small(strata), _STRATUM_KEY).withColumns(
        {"chance": chance, "rank": rank}
    )


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Each stratum's ``last_rank`` in the sample, how many rows are ``tied`` there and for how many there is ``room``.

    Places are counted over nested buckets of the rank, so no task sorts a whole source.
    """
    ranks = (
        ranked.dropna(subset="rank")
        .groupBy(*_STRATUM_KEY, "sample_size", "rank")
        .agg(F.count("*").alias("tied"))
    )
    order = [
        *(
            [F.floor(buckets * F.log2("rank.ratio"))]
            for buckets in _RANK_BUCKETS_PER_DOUBLING
        ),
        [F.col("rank")],
    ]
    return (
        with_preceding_totals(ranks, _STRATUM_KEY, order, ["tied"])
        .withColumn("room", F.col("sample_size") - F.col("tied_before"))
        .filter(F.col("room") > 0)
        .groupBy(*_STRATUM_KEY)
        .agg(
            F.max(F.struct(F.col("rank").alias("last_rank"), "tied", "room")).alias(
                "last"
            )
        )
        .select(*_STRATUM_KEY, "last.*")
    )


def _with_copies(rows: DataFrame, strata: DataFrame) -> DataFrame:
    """Add ``copies``. Only repeated rows among which a sample ends are shuffled, to be counted off."""
    rank = F.col("rank")
    last_rank = F.col("last_rank")
    ends_in_tie = F.col("room") < F.col("tied")
    drawn = _with_sampling_rank(rows, strata).withColumn(
        "chosen", (F.col("chance") >= 1) | (rank <= last_rank)
    )
    if not strata.filter(ends_in_tie).isEmpty():
        is_parted = (ends_in_tie & (rank == last_rank)).eqNullSafe(True)
        parted = with_duplicate_index(
            materialize(with_row_id(drawn.filter(is_parted))), _STRATUM_KEY
        )
        parted = parted.withColumn("chosen", F.col("repeat") < F.col("room")).drop(
            "row", "repeat"
        )
        drawn = drawn.filter(~is_parted).unionByName(parted)
    copies = F.col("whole") + F.when(F.col("chosen"), 1).otherwise(0)
    return drawn.withColumn("copies", copies.cast("int"))
