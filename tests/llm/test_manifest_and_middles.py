"""Fill-in-the-middle examples and dataset manifests against plain Python."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from gridloss.llm import dataset_manifest, middle_filling
from tests.llm.conftest import prose


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _cut(i, text):
    """What becomes of a document, line by line."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if i is None else i}")
    h1, h2, _, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _odd_lines(odd_texts):
    """Texts of many lines: shared chunks, long lines, no line ends, repeats and characters of several bytes."""
    rng, shared = random.Random(5), "\n".join(prose(i, i % 40) for i in range(200))
    rows = [*odd_texts, (50, "\n"), (51, "\n" * 3000), (52, "a" * 20_000), (53, "x <M> y\nz"), (54, "no end"), (55, "end\n")]
    rows += [(100 + i, prose(i, rng.randrange(300)).replace("s ", "é…\n") + shared[: 500 * i]) for i in range(60)]
    return [*rows, (100, rows[-60][1]), (None, "one\ntwo\nthree")]


def test_documents_are_cut_at_lines_and_rebuilt(documents, odd_texts):
    rows = _odd_lines(odd_texts)
    found = middle_filling.fill_in_middle(documents(rows))
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted(map(tuple, found.collect()), key=key) == sorted([(i, *_cut(i, t)) for i, t in rows], key=key)
    rebuilt = found.select("doc_id", middle_filling.original_text(F.col("output"), F.col("form")))
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted([(i, t or "") for i, t in rows], key=str)
    assert middle_filling.fill_in_middle(documents([])).count() == 0
    assert {r.form for r in middle_filling.fill_in_middle(documents(rows), rate=0).collect()} == {"plain"}


def _tree(hashes):
    """Root of a list of digests, and each one's path: siblings before and after it, level by level."""
    paths, members = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(k, min(k + 8, len(hashes))) for k in range(0, len(hashes), 8)]
        for run in runs:
            for k in run:
                step = ([hashes[j] for j in run if j < k], [hashes[j] for j in run if j > k])
                for leaf in members[k]:
                    paths[leaf].append(step)
        members = [[x for k in run for x in members[k]] for run in runs]
        hashes = [sha("".join(hashes[k] for k in run)) for run in runs]
    return hashes[0], paths


def test_manifest_proves_every_row(spark, scratch):
    rng = random.Random(3)
    sizes = {None: 1, "de": 9, "en": 700, "fr": 8, "pt": 64, "é": 65, "zz": 1} | {f"x{i}": 2 for i in range(6)}
    rows = [(lang, rng.choice(["Some text", "small", "", None, "É"])) for lang, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    rows = [(i, text, lang, None if i % 7 else "web", i % 5) for i, (lang, text) in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{scratch}/documents.parquet")

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: sha("".join(map(part, (i, source, lang, n, text))))
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf(*r) for r in groups[g]]) for g in order}
    root, above = _tree([trees[g][0] for g in order])
    expected = {}
    for g, top in zip(order, above):
        for row, path in zip(groups[g], trees[g][1]):
            i, text = row[:2]
            low = text and "".join(c.lower() if c.isascii() else c for c in text)
            folded = leaf(i, low if zlib.crc32(str(i).encode()) % 3 == 0 else text, *row[2:])
            for before, after in [*path, *top]:
                folded = sha("".join([*before, folded, *after]))
            proof = sha("".join("".join(b + a) for b, a in [*path, *top]))
            expected[i] = (leaf(*row), trees[g][0], root, proof, folded, folded == root)
    found = {r[0]: tuple(r)[1:] for r in dataset_manifest.manifest_report(spark, scratch).collect()}
    assert found == expected
    assert {True, False} == {r[-1] for r in found.values()}


def test_manifests_of_no_rows_one_row_and_repeated_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "group string, key long, leaf string, found string, hash string")
    assert dataset_manifest.prove_rows(table([])).count() == 0
    (one,) = dataset_manifest.prove_rows(table([("a", 1, "aa", "aa", "x")])).collect()
    assert (one.key, one.root, one.folded_root, one.proof) == ("1", "aa", "aa", "")
    same = dataset_manifest.prove_rows(table([(None, None, "aa", "aa", "x")] * 3)).collect()
    assert [(r.key, r.folded_root, r.proof) for r in same] == [(None, sha("aaaaaa"), "aaaa")] * 3
