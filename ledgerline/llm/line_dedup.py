"""Removal of repeated and nearly repeated lines, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.common import component_ids, stored, stored_in, stripped
from ledgerline.session import remove_folder, scratch_path

# Shingles are all runs of so many characters in a line; a shorter line is one shingle.
SHINGLE_CHARS = 8
# Shingles are hashed in blocks, in each of which so many start, as every row of a grouping has its own cost.
BLOCK_STARTS = 8
# Shorter lines say too little to count as copies of each other.
MIN_CHARS = 25
BANDS = 8
ROWS = 4
# Lines of one bucket that each line is verified against at first, besides the bucket's first.
NEIGHBOURS = 8


# Bits of the filter that picks out lines worth a second look; a fixed size, whatever the input.
FILTER_BITS = 24


def _lines(documents: DataFrame) -> DataFrame:
    """Every line worth judging: ``doc_id``, ``place`` (from 0), ``line`` (hash of the trimmed line) and ``content``, the trimmed line."""
    return (documents.where("doc_id is not null")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "content"))
            .where(F.length("content") >= MIN_CHARS)
            .withColumn("content", stripped("content")).where("content <> ''")
            .withColumn("line", F.xxhash64("content")))


def _orderings(shingle: str) -> list[Column]:
    """The shingle's place in one ordering of all shingles for each signature row, from its 32-bit hash as a long.

    An xor alone would leave the orderings alike. Multiplying by an odd number, modulo
    2^32, mixes them, so the minima of a line come from different shingles.
    """
    state, places = 1, []
    for _ in range(BANDS * ROWS):
        mask = state = state * 48271 % 2147483647
        state = state * 48271 % 2147483647
        places.append((F.col(shingle).bitwiseXOR(F.lit(mask)) * F.lit(state | 1)).bitwiseAND(F.lit((1 << 32) - 1)))
    return places


def _is_ascii(text: str) -> Column:
    return F.octet_length(text) == F.length(text)


def _hashed_blocks(lines: DataFrame, *kept: str) -> DataFrame:
    """The 32-bit hashes of all shingles of ``content``: a row for each block, ``h0`` to ``h7``, with the columns ``kept``.

    The last shingle fills up the last block, so its hash may stand there several times.
    """
    # A character of fixed width is found at once however far it is; in ASCII text it is a byte.
    lines = lines.select(*kept, _is_ascii("content").alias("ascii"), F.when(_is_ascii("content"), F.col("content").cast(
        "binary")).otherwise(F.encode("content", "UTF-32")).alias("chars"))
    width = F.when(F.col("ascii"), 1).otherwise(4)
    last = F.greatest(F.lit(1), (F.length("chars") / width).cast("int") - (SHINGLE_CHARS - 1))
    start, size = F.col("start"), BLOCK_STARTS + SHINGLE_CHARS - 1
    blocks = lines.select("*", F.explode(F.sequence(F.lit(1), last, F.lit(BLOCK_STARTS))).alias("start")).select(
        *kept, F.when(F.col("ascii"), F.substring("chars", start, size).cast("string")).otherwise(
            F.decode(F.substring("chars", start * 4 - 3, size * 4), "UTF-32")).alias("block"))
    blocks = blocks.withColumn("last", F.greatest(F.lit(1), F.length("block") - (SHINGLE_CHARS - 1)))
    return blocks.select(*kept, *[
        F.hash(F.substring("block", F.least(F.lit(i + 1), F.col("last")), SHINGLE_CHARS)).alias(f"h{i}")
        for i in range(BLOCK_STARTS)])


def _signatures(documents: DataFrame) -> DataFrame:
    """For every distinct line: its hash ``line``, the hash of one place where it stands (``first``),
    whether it is ``repeated``, and its ``buckets``, one for each band.

    Minima are taken in generated code while the shingles stream by, and merge
    in each task before the shuffle, so a line that occurs everywhere costs no more there.
    """
    lines = _lines(documents).select("line", F.xxhash64("doc_id", "place").alias("spot"), "content")
    hashes = [f"h{i}" for i in range(BLOCK_STARTS)]
    blocks = _hashed_blocks(lines, "line", "spot").select("line", "spot", *[F.col(h).cast("long").alias(h) for h in hashes])
    lowest = [F.least(*places) for places in zip(*map(_orderings, hashes))]
    minima = blocks.groupBy("line").agg(F.min("spot").alias("first"), F.max("spot").alias("last"), *[
        F.min(place).alias(f"m{i}") for i, place in enumerate(lowest)])
    return minima.select("line", "first", F.expr("first <> last").alias("repeated"), F.array(*[
        F.xxhash64(F.lit(band), *[f"m{band * ROWS + row}" for row in range(ROWS)])
        for band in range(BANDS)]).alias("buckets"))


def _neighbours(signatures: DataFrame) -> DataFrame:
    """``bucket``, ``line`` and ``partners``: the bucket's first line and those just before it, by order of the hashes.

    A line without another before it has no row.
    """
    members = signatures.select("line", F.explode("buckets").alias("bucket"))
    order = Window.partitionBy("bucket").orderBy("line")
    partners = F.array(F.first("line").over(order), *[F.lag("line", i).over(order) for i in range(1, NEIGHBOURS + 1)])
    # Most lines are alone in their buckets and have no line before them.
    return members.select("bucket", "line", partners.alias("partners")).where("partners[1] is not null")


def _open_pairs(neighbours: DataFrame, components: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``line``-``other`` of crowded buckets that are not compared yet and could join two components.

    Similar lines share one of their rarest shingles: of n, those up to number
    n - ceil(similarity x n) + 1. Only lines that do, that lie in different components
    and have enough shingles left from there on are paired, so no similar pair is missed.
    """
    crowded = neighbours.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.col("partners")[0]).alias("first")).where(
        F.col("n") > NEIGHBOURS + 1)
    members = (neighbours.select("bucket", "line").join(crowded.select("bucket"), "bucket")
               .union(crowded.select("bucket", "first")).join(components, "line", "left")
               .withColumn("component", F.coalesce("component", "line")))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    lines = members.join(mixed, "bucket", "left_semi").select("line", "component").distinct()
    shingles = stored(lines.join(sets, "line").select(
        "line", "component", "size", F.explode("own").alias("shingle")), "open-shingles")
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("line").orderBy("uses", "shingle")
    rare = (shingles.join(uses, "shingle").withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.col("size") - F.ceil(similarity * F.col("size") - 1e-9) + 1)
            .where("uses > 1").select("shingle", "line", "component", "size", "place"))
    rare = stored(rare, "rare-shingles")
    others = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("line", "component", "size", "place")])
    # All that the two can share if this is their first common shingle, against what similar sets share.
    most = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) + 1
    near = most >= similarity / (1 + similarity) * (F.col("size") + F.col("other_size")) - 1e-9
    return (rare.join(others, "shingle").where("line < other_line and component <> other_component").where(near)
            .select("line", F.col("other_line").alias("other")).distinct())


def _marked(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``lines`` whose hash is in ``wanted``, and a few others.

    A bitmap of fixed size stands for the wanted hashes, so no text is shuffled to find them.
    """
    word = F.col("line").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) / 64
    bit = F.expr("shiftleft(1L, int(line & 63))")
    bitmap = wanted.groupBy(word.cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (lines.withColumn("word", word.cast("int")).join(F.broadcast(bitmap), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


def _shingle_sets(pairs: DataFrame, signatures: DataFrame, lines: DataFrame) -> DataFrame:
    """``line``, ``own``, its set of hashed shingles, and ``size``, their number, for every line of the ``pairs``."""
    paired = pairs.select("line").union(pairs.select("other")).distinct()
    # A line is read at one of its places, however often it is repeated.
    read_at = signatures.select("line", "first").join(paired, "line", "left_semi")
    read = lines.withColumn("first", F.xxhash64("doc_id", "place")).join(read_at, ["line", "first"])
    blocks = _hashed_blocks(read, "line", "first").select(
        "line", "first", F.array(*[f"h{i}" for i in range(BLOCK_STARTS)]).alias("hashes"))
    # The join has dealt the rows by these two columns, so they are grouped where they are.
    sets = blocks.groupBy("line", "first").agg(F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("own"))
    return sets.select("line", "own", F.size("own").alias("size"))


def _alike_in_size(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose sets are near enough in size to be similar; no set is read for this."""
    sizes = sets.select("line", "size")
    both = pairs.join(sizes, "line").join(sizes.select(F.col("line").alias("other"), F.col("size").alias("other_size")), "other")
    low, high = F.least("size", "other_size"), F.greatest("size", "other_size")
    return both.where(low >= similarity * high - 1e-9).select("line", "other")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose shingle sets have this Jaccard similarity, as links ``a``-``b``."""
    common = F.size(F.array_intersect("mine.own", "theirs.own"))
    # What similar sets have in common at least, so that the costly side is worked out once.
    least = similarity / (1 + similarity) * (F.col("mine.size") + F.col("theirs.size")) - 1e-9
    # Both joins read the sets with the same columns, so Spark shuffles them once.
    return (pairs.select(F.col("line").alias("a"), F.col("other").alias("b"))
            .join(sets.alias("mine"), F.col("a") == F.col("mine.line"))
            .join(sets.alias("theirs"), F.col("b") == F.col("theirs.line"))
            .where(common >= least)
            .select("a", "b"))


def _components(neighbours: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``line`` and ``component`` of every line similar to another, but for the component's own smallest line.

    The ``pairs`` of neighbours join most lines. What crowded buckets leave open is
    compared between the components that this gives.
    """
    found = stored(component_ids(_verified(_alike_in_size(pairs, sets, similarity), sets, similarity)).withColumnRenamed("node", "line"), "line-components")
    links = _verified(_open_pairs(neighbours, found, sets, similarity), sets, similarity)
    for end in ("a", "b"):
        names = found.select(F.col("line").alias(end), F.col("component").alias("name"))
        links = links.join(names, end, "left").withColumn(end, F.coalesce("name", end)).drop("name")
    joined = component_ids(links.select("a", "b"))
    renamed = joined.select(F.col("node").alias("component"), F.col("component").alias("name"))
    renamed = found.join(renamed, "component", "left").select("line", F.coalesce("name", "component").alias("component"))
    return stored(renamed.union(joined), "line-components")


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``dropped``, the sorted positions (from 0) of its lines that repeat an earlier line.

    Lines are similar if their shingle sets have a Jaccard ``similarity`` of at
    least this. Of each component of equal or similar lines one stays: the first in
    the document with the smallest id. Only documents that lose lines are returned.

    Lines that share the four minima of one of eight bands are candidates; at a
    similarity of 0.8 a pair shares a bucket with probability 0.985, at 0.9 with
    0.9998. In its bucket, in order of the hashes, a line is verified against the
    first and the eight before it. Small buckets are thus checked pair by pair, and a
    large family of copies is joined by a chain of links. In larger buckets, lines of
    different components that share a rare shingle are verified too, so every
    similar pair of a bucket ends in one component.
    """
    spark = documents.sparkSession
    signatures_folder, texts_folder, sets_folder = [
        scratch_path(spark, purpose) for purpose in ("line-signatures", "line-texts", "line-shingles")]
    signatures = stored_in(_signatures(documents), signatures_folder)
    neighbours = stored(_neighbours(signatures), "line-neighbours")
    pairs = stored(neighbours.select("line", F.explode("partners").alias("other")).where("other <> line").distinct(),
                   "line-pairs")
    wanted = signatures.where("repeated").select("line").union(pairs.select("line")).union(pairs.select("other"))
    texts = stored_in(_marked(_lines(documents), wanted), texts_folder)
    sets = stored_in(_shingle_sets(pairs, signatures, texts), sets_folder)
    remove_folder(spark, signatures_folder)
    places = stored(texts.drop("content"), "line-places")
    remove_folder(spark, texts_folder)
    components = _components(neighbours, pairs, sets, similarity)
    remove_folder(spark, sets_folder)
    counts = places.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc"))
    groups = (counts.join(components, "line", "left")
              .withColumn("component", F.coalesce("component", "line")))
    keepers = groups.groupBy("component").agg(F.min("doc").alias("keeper"), F.sum("n").alias("n")).where("n > 1")
    marked = groups.join(keepers.drop("n"), "component").select("line", "component", "keeper")
    repeats = places.join(marked, "line")
    elsewhere = repeats.where("doc_id <> keeper").select("doc_id", "place")
    at_home = repeats.where("doc_id = keeper")
    first = at_home.groupBy("component").agg(F.min("place").alias("first"))
    again = at_home.join(first, "component").where("place <> first").select("doc_id", "place")
    return elsewhere.union(again).groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("dropped"))


def dedup_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every document with its ``text`` rid of repeated lines, and ``n_dropped``, their number.

    Lines end at ``\\n``. Lines under 25 characters are left alone, so blank
    lines and short headings stay. A document all of whose lines repeat keeps
    an empty text. Null and empty texts are returned as they are, as are rows
    with a null id. Rows that repeat an id lose the same lines. Other columns,
    are kept unchanged, except that a column named ``n_dropped`` is replaced.
    """
    dropped = repeated_lines(documents, similarity).withColumnRenamed("doc_id", "doc")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"))
    joined = rows.join(dropped, "doc", "left").withColumn(
        "lines", F.when(F.col("dropped").isNotNull(), F.split("row.text", "\n")))
    # The runs of lines between dropped ones, each copied once.
    kept = F.expr("""
        array_join(flatten(transform(sequence(0, size(dropped)), i -> slice(
            lines,
            if(i = 0, 0, dropped[i - 1] + 1) + 1,
            if(i = size(dropped), size(lines), dropped[i]) - if(i = 0, 0, dropped[i - 1] + 1)))), '\n')""")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    others = {c: F.col(f"row.`{c}`").alias(c) for c in documents.columns if c != "n_dropped"}
    return joined.select(*(others | {"text": text.alias("text")}).values(),
                         F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
