import random
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.llm import line_dedup
from ledgerline.session import checkpoint_root

random.seed(5)
WORDS = ["".join(random.choices("abcdefghijklmnop", k=random.randint(3, 9))) for _ in range(2000)]


def sentence(words=30):
    return " ".join(random.choices(WORDS, k=words))


def shingles_of(line):
    return {line[i:i + 8] for i in range(len(line) - 7)}


def texts(table):
    return {r.doc_id: r.text for r in line_dedup.dedup_lines(table).collect()}


def test_one_copy_of_equal_and_similar_lines_stays(documents_of):
    shared, own = sentence(60), [sentence() for _ in range(4)]
    edited = " ".join(shared.split()[:30] + ["changed"] + shared.split()[31:])
    result = texts(documents_of([
        (2, f"{own[0]}\n{shared}\nshort", "a"), (1, f"short\n{edited}\n{own[1]}\n{edited} ", "b"),
        (3, f"{shared}\n{own[2]}", "a"), (4, own[3], "a")]))
    assert result == {1: f"short\n{edited}\n{own[1]}", 2: f"{own[0]}\nshort", 3: own[2], 4: own[3]}


def test_lines_that_differ_inside_long_words_stay(documents_of):
    """Made-up addresses, digests and numbers, each a single word."""
    lines = [start + "".join(random.choices("0123456789abcdef", k=40))
             for start in ("https://", "sha256:0", "10000000", "Donaudam") for _ in range(5)]
    assert texts(documents_of([(i, line, "a") for i, line in enumerate(lines)])) == dict(enumerate(lines))


def test_large_family_of_edited_lines_becomes_one(documents_of):
    base = sentence(80).split()
    rows = []
    for i in range(300):
        edited = list(base)
        for place in random.sample(range(80), 2):
            edited[place] = random.choice(WORDS)
        rows.append((i, " ".join(edited), "a"))
    kept = [i for i, text in texts(documents_of(rows)).items() if text]
    assert len(kept) <= 3 and 0 in kept


def test_found_pairs_against_brute_force(documents_of):
    lines = []
    for _ in range(60):
        words = sentence(random.randint(12, 60)).split()
        lines.append(" ".join(words))
        words[random.randrange(len(words))] = "other"
        lines.append(" ".join(words))
    shingles = [shingles_of(line) for line in lines]
    similar = {j for j in range(120) for i in range(j) if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])}
    emptied = {i for i, text in texts(documents_of([(i, line, "a") for i, line in enumerate(lines)])).items() if not text}
    assert emptied <= similar and len(emptied) >= 0.9 * len(similar)


def test_short_similar_lines_are_found(documents_of):
    """Of 18 shingles each, 16 are common: a similarity of 0.8, at which 0.985 of all pairs are to be found."""
    tails = ["".join(random.choices("abcdefghijklmnop", k=23)) for _ in range(2000)]
    rows = [(2 * i + j, start + tail, "a") for i, tail in enumerate(tails) for j, start in enumerate(("xx", "yy"))]
    assert sum(not text for text in texts(documents_of(rows)).values()) >= 0.975 * len(tails)


def test_crowded_buckets_against_all_pairs(documents_of):
    """Most pairs of this family are a little less than similar, so few lines link to their neighbours."""
    base, lines = sentence(80).split(), []
    for _ in range(250):
        edited = list(base)
        for place in random.sample(range(80), random.randint(3, 8)):
            edited[place] = random.choice(WORDS)
        lines.append(" ".join(edited))
    shingles = [shingles_of(line) for line in lines]
    root = list(range(250))
    for j in range(250):
        for i in range(j):
            if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    kept = {i for i, text in texts(documents_of([(i, line, "a") for i, line in enumerate(lines)])).items() if text}
    assert set(root) <= kept and len(kept) <= len(set(root)) + 5


def test_odd_rows_and_empty_table(odd_documents):
    result = line_dedup.dedup_lines(odd_documents)
    assert result.columns == odd_documents.columns + ["n_dropped"]
    assert result.count() == odd_documents.count()
    assert {r.doc_id: r.text for r in result.where("doc_id < 4").collect()} == {1: None, 2: "", 3: " \n\n "}
    assert line_dedup.dedup_lines(odd_documents.limit(0)).collect() == []


def test_disk_is_freed_while_lines_are_compared(spark, documents_of):
    """Shuffle files, signatures and shingle sets go once they have been used; the session keeps its settings."""
    def shuffled():
        return sum(f.stat().st_size for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
                   .localDirsString() for f in Path(d).rglob("shuffle_*.data"))

    table = documents_of([(i, f"{sentence()}\n{line}", "a") for line in (sentence(), sentence()) for i in range(20)])
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(key), shuffled()
    folders = set(Path(checkpoint_root(spark)).iterdir())
    line_dedup.repeated_lines(table)
    # Single rows that only count links may stay; the signatures alone take about 10 kB.
    assert shuffled() - before < 5_000
    left = {f.name.rsplit("-", 1)[0] for f in set(Path(checkpoint_root(spark)).iterdir()) - folders}
    assert "line-places" in left and not left & {"line-signatures", "line-shingles"}
    assert spark.conf.get(key) == setting


def test_texts_of_lines_do_not_stay_on_disk(spark, documents_of):
    """Once their shingles are known, lines are told apart by hashes."""
    folders = set(Path(checkpoint_root(spark)).iterdir())
    line = sentence()
    line_dedup.repeated_lines(documents_of([(i, f"{sentence()}\n{line}", "a") for i in range(20)]))
    left = [f / "data" for f in set(Path(checkpoint_root(spark)).iterdir()) - folders if (f / "data").exists()]
    assert left and not any("content" in spark.read.parquet(str(f)).columns for f in left)


def test_blocks_hash_every_run_of_characters(spark):
    lines = ["short", "8 chars.", "a plain line of words", "größere Wörter überall", "smile 😀 and 漢字 in one line"]
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line long, content string")
    got = {i: set() for i in range(len(lines))}
    for i, *hashes in line_dedup._hashed_blocks(table, "line").collect():
        got[i] |= set(hashes)
    runs = [(i, line[at:at + 8]) for i, line in enumerate(lines) for at in range(max(1, len(line) - 7))]
    want = {i: set() for i in range(len(lines))}
    for i, h in spark.createDataFrame(runs, "line long, run string").select("line", F.hash("run")).collect():
        want[i].add(h)
    assert got == want
