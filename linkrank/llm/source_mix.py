"""Mix documents to target shares by iterative proportional fitting.

The words of a corpus are counted per cell (one combination of source,
language, topic).  Cell weights are then raked: scaled so that one dimension's
totals meet their targets, then the next one's, over and over, until all agree.
A stated share of all words is kept, and no cell more than once: where a rare
value has too few words for its target, it is kept whole and the others fill up.
Each document is kept with its cell's calibrated probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.workspace import ScratchTable, checkpoint_root

#: What stands for a null source, language or topic.
MISSING = "(none)"
DIMENSIONS = ["source", "lang", "topic"]
#: By default, large sources and languages weigh less and topics keep their shares.
FLATTENING = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: By default, the share of words that is kept.
KEPT_SHARE = 0.4
#: Up to so many cells, one task rakes them without a shuffle, and their weights are sent to every task (a few MB).
FEW_CELLS = 50_000
#: Rounds of raking between two checks of the targets.
ROUNDS_AT_ONCE = 4


def n_words(text: Column) -> Column:
    """Number of words (runs of non-space characters) of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def text_kind(text: Column) -> Column:
    """A coarse topic that needs no model: what a text mostly is made of.

    ``figures`` and ``signs`` for texts with more than a tenth of digits or of
    marks like #, $, %, |; ``list`` for texts with lines of under 40
    characters on average, else ``prose``.
    """
    length = F.greatest(F.length(text), F.lit(1))
    share = lambda characters: 1 - F.length(F.translate(text, characters, "")) / length
    lines = length - F.length(F.translate(text, "\n", "")) + 1
    return (
        F.when(share("0123456789") > 0.1, "figures")
        .when(share("#$%&*|<>{}[]=_\\~^") > 0.1, "signs")
        .when(length / lines < 40, "list")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares ``value, share`` that flatten a dimension: its present shares to a power below 1."""
    totals = cells.groupBy(F.col(dimension).alias("value")).agg((F.sum("words") ** power).alias("share"))
    everything = totals.agg(F.sum("share")).first()[0]
    return totals.withColumn("share", F.col("share") / F.lit(everything))


def _within_reach(known: DataFrame, dimension: str, kept: float) -> DataFrame:
    """``known`` with a dimension's goals in words: ``kept`` in all, and for no value more than it has."""
    goal = F.col(f"goal_{dimension}")
    totals = known.groupBy(dimension, goal).agg(F.sum("words").alias("has")).checkpoint()
    scale, whole = kept, -1
    while True:  # values kept whole leave more to the others, which may then be kept whole too
        short = F.col("has") <= goal * scale
        now = totals.agg(F.count_if(short).alias("n"), F.sum(F.when(short, F.col("has"))).alias("has"), F.sum(F.when(~short, goal)).alias("open")).first()
        if now.n == whole or not now.open:
            break
        scale, whole = (kept - (now.has or 0)) / now.open, now.n
    reached = F.when(short, F.col("has")).otherwise(goal * scale)
    return known.drop(f"goal_{dimension}").join(totals.select(dimension, reached.alias(f"goal_{dimension}")), dimension)


def raked_weights(
    cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_rounds: int = 60, share: float | None = None
) -> DataFrame:
    """``cells`` with a ``weight`` by which their words meet all ``targets``.

    With a ``share``, weights are such that this share of the words is kept
    when each cell is kept in proportion to its weight, and whole from 1 on.
    Values with too few words for their target are then kept whole.

    ``cells`` has one row per combination of the dimensions and its number of
    ``words``; ``targets`` maps each dimension to its ``value, share``.  A
    value without a target, or with a target of 0, weighs 0.  Targets of values
    without words are left out and the others scaled up.  Ends when every share
    is within ``tolerance`` of its target, relative to it, or after
    ``most_rounds`` where targets contradict each other.
    """
    checkpoint_root(cells.sparkSession)
    known = cells.where("words > 0")
    together = known.count() <= FEW_CELLS
    for dimension, shares in targets.items():
        present = shares.where("share > 0").join(known.select(F.col(dimension).alias("value")).distinct(), "value", "left_semi")
        everything = present.agg(F.sum("share")).first()[0]
        known = known.join(present.select(F.col("value").alias(dimension), (F.col("share") / F.lit(everything)).alias(f"goal_{dimension}")), dimension)
    known = known.withColumn("weight", F.lit(1.0 if share is None else share)).checkpoint()
    counted = F.col("weight")
    if share is not None:
        counted = F.least(counted, F.lit(1.0))
        kept = share * (known.agg(F.sum("words")).first()[0] or 0)
        for dimension in targets:
            known = _within_reach(known, dimension, kept)
        known = known.checkpoint()
    gaps = [f"gap_{d}" for d in targets]
    known = known.coalesce(1) if together else known
    for _ in range(0, most_rounds, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            for dimension in targets:
                now = F.sum(F.col("words") * counted).over(Window.partitionBy(dimension))
                known = known.withColumn(f"gap_{dimension}", F.col(f"goal_{dimension}") / now)
                known = known.withColumn("weight", F.col("weight") * F.col(f"gap_{dimension}"))
        known = known.checkpoint()
        worst = known.agg(*(F.max(F.abs(F.col(g) - 1)) for g in gaps)).first()
        known = known.drop(*gaps)
        known = known.coalesce(1) if together else known
        if max(g or 0.0 for g in worst) <= tolerance:
            break
    weights = known.select(*targets, "weight")
    return cells.join(weights, list(targets), "left").fillna(0.0, ["weight"]).select(*targets, "words", "weight")


def _labelled(documents: DataFrame, topic: Column | None, *others: Column) -> DataFrame:
    """Id, cell and number of words of every row, beside the columns ``others``."""
    kind = text_kind(F.coalesce("text", F.lit(""))) if topic is None else topic
    return documents.select(
        *others,
        "doc_id",
        F.coalesce("source", F.lit(MISSING)).alias("source"),
        F.coalesce("lang", F.lit(MISSING)).alias("lang"),
        F.coalesce(kind, F.lit(MISSING)).alias("topic"),
        n_words(F.col("text")).cast("long").alias("words"),
    )


def _decided(labelled: DataFrame, targets: dict[str, DataFrame] | None, powers: dict[str, float], seed: int, share: float) -> DataFrame:
    """Every labelled row beside its weight, its probability and whether it is chosen."""
    checkpoint_root(labelled.sparkSession)
    cells = labelled.groupBy(*DIMENSIONS).agg(F.sum("words").alias("words")).checkpoint()
    goals = {d: (targets or {}).get(d) for d in DIMENSIONS}
    goals = {d: tempered_targets(cells, d, powers[d]) if g is None else g for d, g in goals.items()}
    weights = raked_weights(cells, goals, share=share)
    weights = weights.select(*DIMENSIONS, "weight", F.least("weight", F.lit(1.0)).alias("probability")).checkpoint()
    if weights.count() <= FEW_CELLS:  # then documents need no shuffle
        weights = weights.hint("broadcast")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        labelled.join(weights, DIMENSIONS, "left")
        .fillna(0.0, ["weight", "probability"])
        .withColumn("chosen", draw < F.col("probability"))
    )


def mix_sources(
    documents: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    topic: Column | None = None,
    powers: dict[str, float] = FLATTENING,
    seed: int = 0,
    share: float = KEPT_SHARE,
) -> DataFrame:
    """Choose documents so that their words meet targets by source, language and topic.

    ``documents`` has ``doc_id, text, lang, source``; ``topic`` defaults to
    :func:`text_kind`.  ``targets`` may map ``source``, ``lang`` and ``topic``
    to wanted shares (``value, share``); a dimension without one gets its
    present shares to its power in ``powers`` (1 holds them, below 1 flattens).
    About ``share`` of the words with targets is kept, and the mix is met in
    expectation.  No document comes twice, so a value with too few words for
    its target is kept whole and falls short of it; a smaller ``share`` lets
    more values meet theirs.

    Returns one row per input row: ``doc_id``, ``source``, ``lang``, ``topic``,
    ``words``, ``weight``, ``probability`` and ``chosen``.  The choice depends
    on id, seed and probability only.  Null values form a class of their own,
    ``(none)``.  A text without words has no part in the shares and is chosen
    with its source, language and topic if other texts there have words, else
    left out.  Rows that repeat an id share its lot within a cell.
    """
    # texts are read once; all else works on their labels
    labelled = ScratchTable(_labelled(documents, topic), "labels").rows
    decided = _decided(labelled, targets, powers, seed, share)
    return decided.select("doc_id", *DIMENSIONS, "words", "weight", "probability", "chosen")


def chosen_documents(
    documents: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    topic: Column | None = None,
    powers: dict[str, float] = FLATTENING,
    seed: int = 0,
    share: float = KEPT_SHARE,
) -> DataFrame:
    """The rows of ``documents`` that :func:`mix_sources` chooses, as they are."""
    # written beside their labels, so that texts are read and labelled once
    labelled = ScratchTable(_labelled(documents, topic, F.struct("*").alias("document")), "labels").rows
    return _decided(labelled, targets, powers, seed, share).where("chosen").select("document.*")
