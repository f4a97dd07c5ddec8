"""Fingerprint texts by their paragraphs, so that two versions can be compared.

A fingerprint is an invertible Bloom lookup sketch: every distinct paragraph
digest is folded into one cell of each of three parts.  Subtracting two
sketches leaves the paragraphs that differ, which peeling recovers one pure
cell after another; if the sketch was too small for the difference, a larger
one of both texts is tried.

Everything is a column expression, so whole texts stay inside the engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingsmith.llm.common import read_corpus, text_of

PARTS = 3
WIDTH = 8  # cells in each part
ROUNDS = 8
GROUP = 8
RANGES = 512
NO_ID = -(1 << 63)

# A paragraph ends at a line break.  Long lines are also cut before a word that
# starts with one of these capitals, so that an edit changes only the pieces it
# touches.
PIECE_END = " (?=[AEIOUÄÖÜÉÈÊÍÓ])"


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for an empty text."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.split(line, PIECE_END))
    parts = F.filter(F.flatten(lines), lambda part: part != "")
    return F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part)))


def _holds(cell: Column, digest: Column, width: int) -> Column:
    """Whether a digest falls into this cell of its part."""
    return F.call_function("shiftright", digest, cell["shift"]).bitwiseAND(F.lit(width - 1)) == cell["slot"]


def _with(cell: Column, n: Column, key: Column, check: Column) -> Column:
    return F.struct(
        cell["shift"].alias("shift"), cell["slot"].alias("slot"), n.alias("n"), key.alias("key"), check.alias("check")
    )


def _fold(cell: Column, digest: Column, sign: Column) -> Column:
    check = cell["check"].bitwiseXOR(F.xxhash64(digest))
    return _with(cell, cell["n"] + sign, cell["key"].bitwiseXOR(digest), check)


def _empty(width: int) -> Column:
    """The cells of an empty sketch: which bits of a digest choose them, and which value."""
    none = F.lit(0).cast("bigint")
    names = "shift", "slot", "n", "key", "check"
    places = [(part, slot) for part in range(PARTS) for slot in range(width)]
    cells = [(F.lit(20 * part), F.lit(slot).cast("bigint"), F.lit(0), none, none) for part, slot in places]
    return F.array(*[F.struct(*[x.alias(name) for x, name in zip(cell, names)]) for cell in cells])


def sketch(digests: Column, width: int) -> Column:
    """The cells (count, xor of digests, xor of their hashes) of some digests.

    ``width``, a power of two, is the number of cells in each part.
    """
    return F.transform(
        _empty(width),
        lambda cell: F.aggregate(
            F.filter(digests, lambda d: _holds(cell, d, width)), cell, lambda x, d: _fold(x, d, F.lit(1))
        ),
    )


def subtract(a: Column, b: Column) -> Column:
    """What is left of two sketches of one size; digests in both cancel."""
    return F.zip_with(
        a,
        b,
        lambda x, y: _with(
            x, x["n"] - y["n"], x["key"].bitwiseXOR(y["key"]), x["check"].bitwiseXOR(y["check"])
        ),
    )


def peel(difference: Column, width: int) -> Column:
    """The number of differing digests in a subtracted sketch, or null if it is too full.

    The fold alternates: find the pure cells, then take their digests out of
    every cell that holds them.
    """

    def pure(cells: Column) -> Column:
        alone = F.filter(cells, lambda x: (F.abs(x["n"]) == 1) & (F.xxhash64(x["key"]) == x["check"]))
        return F.array_distinct(F.transform(alone, lambda x: F.struct(x["n"].alias("n"), x["key"].alias("key"))))

    def without(cells: Column, found: Column) -> Column:
        return F.transform(
            cells,
            lambda cell: F.aggregate(
                F.filter(found, lambda d: _holds(cell, d["key"], width)),
                cell,
                lambda x, d: _fold(x, d["key"], -d["n"]),
            ),
        )

    def state(cells: Column, found: Column, count: Column) -> Column:
        return F.struct(cells.alias("cells"), found.alias("found"), count.alias("count"))

    def step(s: Column, i: Column) -> Column:
        taken = state(without(s["cells"], s["found"]), s["found"], s["count"] + F.size(s["found"]))
        return (
            F.when((i > 0) & (F.size(s["found"]) == 0), s)
            .when(i % 2 == 0, state(s["cells"], pure(s["cells"]), s["count"]))
            .otherwise(taken)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(2 * ROUNDS - 1)),
        state(difference, F.array().cast("array<struct<n:int,key:bigint>>"), F.lit(0)),
        step,
        lambda s: F.when(F.forall(s["cells"], lambda x: (x["n"] == 0) & (x["key"] == 0)), s["count"]),
    )


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Shared share of two texts' paragraphs, from 0 to 1; two empty texts are alike.

    ``a`` and ``b`` are digests, with their small sketches.  More sketches are made
    only where the small ones do not peel.
    """
    both = (F.size(a) + F.size(b)).cast("bigint")
    differing = F.coalesce(peel(subtract(sketch_a, sketch_b), WIDTH), _peel_in_groups(a, b, both))
    return F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))


def _peel_in_groups(a: Column, b: Column, both: Column) -> Column:
    """The number of differing digests, from one sketch for each group of about ``GROUP``.

    With more sketches instead of longer ones the work grows with the texts, not
    with their squares.  A group that does not peel gets a sketch twice as
    large, and the last few are compared digest by digest.
    """
    count = F.floor(both / GROUP) + 1
    numbers = F.sequence(F.lit(0).cast("bigint"), count - 1)
    group = F.transform(numbers, lambda g: F.struct(g.alias("g"), count.alias("of")))
    pairs = F.transform(
        group,
        lambda g: F.struct(
            F.filter(a, lambda d: F.pmod(d, g["of"]) == g["g"]).alias("a"),
            F.filter(b, lambda d: F.pmod(d, g["of"]) == g["g"]).alias("b"),
        ),
    )

    def differing(pair: Column) -> Column:
        x, y = pair["a"], pair["b"]
        tries = [peel(subtract(sketch(x, width), sketch(y, width)), width) for width in (WIDTH, 2 * WIDTH)]
        return F.coalesce(*tries, F.size(F.array_except(x, y)) + F.size(F.array_except(y, x)))

    return F.aggregate(pairs, F.lit(0), lambda n, pair: n + differing(pair))


def as_text(cells: Column) -> Column:
    """A sketch as text: the counts and keys of its cells."""
    return F.array_join(F.transform(cells, lambda x: F.concat(F.hex(x["n"]), F.lit("."), F.hex(x["key"]))), "-")


def with_next(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text, digests, cells, and those of the next document as ``next``.

    The next document has the next lower id; after the lowest comes the highest.
    Ids are cut into ranges of about equal counts, each sorted on its own, with
    the first document of the following range added at the end.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    shares = F.array(*[F.lit(k / RANGES) for k in range(1, RANGES)])
    keys = docs.select(key.alias("key"))
    bounds = sorted(set(keys.agg(F.percentile_approx("key", shares)).first()[0] or []))
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("key"))) if bounds else F.lit(0)
    tops = sorted(keys.groupBy(place.alias("range")).agg(F.max("key").alias("top")).collect())
    if not tops:  # no documents
        tops = [(0, NO_ID)]
    above = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}
    hosts = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])
    rows = docs.select("doc_id", text_of(docs).alias("text"), key.alias("key"))
    places = F.array(
        F.struct(place.alias("range"), F.lit(False).alias("guest")),
        F.struct(F.try_element_at(hosts, "key").alias("range"), F.lit(True).alias("guest")),
    )
    spread = rows.withColumn("at", F.explode(F.filter(places, lambda x: x["range"].isNotNull())))
    drawn = (
        spread.withColumn("digests", paragraph_digests(F.col("text")))
        .withColumn("cells", sketch(F.col("digests"), WIDTH))
        .select("doc_id", "key", "at", F.struct("text", "digests", "cells").alias("own"))
    )
    order = Window.partitionBy("at.range").orderBy("at.guest", F.desc("key"), "own.text")
    return (
        drawn.withColumn("next", F.lead("own").over(order))
        .where("not at.guest")
        .select("doc_id", "own.*", "next")
    )


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and its edited version, and how alike they are.

    The edited version has its last third replaced by the beginning of the next
    document.  Takes ``doc_id`` and ``text``; a null text is empty, a null id
    comes last, rows with one id are ordered by text.  A single document is its
    own neighbour.
    """
    third = F.floor(F.col("n_chars") / 3)
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int"))
    edited = F.concat(kept, F.substring("next.text", F.lit(1), third.cast("int")))
    versions = (
        with_next(docs)
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
        .withColumn("edited", edited)
        .withColumn("edited_digests", paragraph_digests(F.col("edited")))
        .withColumn("edited_cells", sketch(F.col("edited_digests"), WIDTH))
    )
    own = F.col("digests"), F.col("cells")
    return versions.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("cells")).alias("fingerprint"),
        as_text(F.col("edited_cells")).alias("edited_fingerprint"),
        likeness(own[0], F.col("edited_digests"), own[1], F.col("edited_cells")).alias("near_edited"),
        likeness(own[0], F.col("next.digests"), own[1], F.col("next.cells")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited version."""
    return fingerprint_versions(read_corpus(spark, data_dir))
