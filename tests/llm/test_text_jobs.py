"""Exact text operations against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twinlens.llm.decontamination import find_passages
from twinlens.llm.ngram_join import families, group_similar_texts
from twinlens.llm.secret_scan import ASSIGN, find_secrets, without_spans
from twinlens.llm.sequence_packing import fewest_sequences, pack_pieces, tokenised_pieces
from twinlens.llm.sharding import balanced_shards

DOCS = "doc_id long, text string, key string, node long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed, number=150):
    """Random texts, near and exact copies of them, and odd rows.  All invented."""
    rng = random.Random(seed)
    words = [f"w{x}é" if x % 7 == 0 else f"W{x}" for x in range(400)]
    texts = [[rng.choice(words) for _ in range(rng.choice([1, 2, 4, 12, 60, 200]))] for _ in range(number)]
    for base in range(0, 60, 2):
        copy = list(texts[base])
        for _ in range(len(copy) // 60):
            copy[rng.randrange(len(copy))] = "changed"
        texts += [copy, list(texts[base])]
    rows = [(n, " ".join(x), None, 1) for n, x in enumerate(texts)]
    return [*rows, (900, None, "k", None), (901, "", None, None), (902, " \n\t", None, None), rows[0], (903, "long " * 30000, None, 0)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    rows = made_up(width)
    sets = {}
    for doc_id, text, *_ in rows:
        words = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(text)) if x]
        runs = range(max(1, len(words) - width + 1)) if words else ()
        sets[doc_id] = {tuple(words[x : x + width]) for x in runs}
    group = {x: x for x in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {x: low if g == high else g for x, g in group.items()}
    found = group_similar_texts(spark.createDataFrame(rows, DOCS), width, percent).collect()
    assert sorted(tuple(x) for x in found) == sorted((x[0], len(sets[x[0]]), group[x[0]]) for x in rows)
    assert len(set(group.values())) < len(group)


def test_groups_of_nothing(spark):
    assert group_similar_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_passages_equal_a_plain_search(spark):
    rows = made_up(9)
    items = [(1, " ".join(rows[5][1].split()[:30])), (2, "W1"), (2, rows[7][1]), (3, None), (4, "not here at all"), (None, rows[11][1])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        for first in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[first : first + 10]), set()).add("" if item is None else str(item))
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, names = word.findall(lower(text)), set(), set()
        for run, own in windows.items():
            for first in range(len(words) - len(run) + 1):
                if tuple(words[first : first + len(run)]) == run:
                    hit |= set(range(first, first + len(run)))
                    names |= own
        expected.append((doc_id, len(words), len(hit), sorted(names)))
    found = find_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((x.doc_id, x.n_words, x.n_hit, x["items"]) for x in found.collect()) == sorted(expected)
    assert sum(x[2] > 0 for x in expected) > 3


def test_near_passages_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c x d e f g h i j k"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e f g h i j")], "item_id long, text string")
    found = {x.doc_id: x for x in find_passages(docs, items).collect()}
    assert found[1].n_hit == 0 and found[1].near_items == ["7"] and found[2].n_words == 0
    assert find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert find_passages(docs.limit(0), items).count() == 0


def test_secrets_of_known_forms_and_random_strings(spark):
    # Invented strings in the form of credentials.
    rng = random.Random(4)
    drawn = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(44))
    texts = [
        "😀é Token: abcdef AKIA" + "A" * 16, "token=ab secret = 'x.y/z-1'", "0123456789abcdef" * 3, None, "", drawn,
        *["internationalisationalism and src/main/java/com/example/words " + "word" * 12] * 20,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: [(y.kind, y.start, y.end) for y in x.spans] for x in find_secrets(rows).collect()}
    for doc_id, text in enumerate(texts):
        plain = re.sub(r"\(\?i:(.*?)\)", r"\1", ASSIGN)
        assigned = [("assign", *m.span()) for m in re.finditer(plain, text or "", re.I | re.A) if len(m[2]) >= 6]
        assert [x for x in found[doc_id] if x[0] == "assign"] == assigned
    assert ("access", 17, 37) in found[0] and found[2] == [("hex", 0, 48)] and found[5] == [("random", 0, 44)]
    assert not any(found[x] for x in (3, 4, *range(6, len(texts))))
    cut = rows.join(find_secrets(rows), "doc_id").select("doc_id", without_spans(rows["text"], "spans", "[x]").alias("text"))
    assert dict(cut.collect())[0] == "😀é [x] [x]" and dict(cut.collect())[5] == "[x]"


def test_passages_do_not_begin_before_a_text(spark):
    docs = spark.createDataFrame([(1, "x y z a b c q x"), (2, "x x x x x y z a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "x x x x x y z a b c")], "item_id long, text string")
    assert {x.doc_id: x.n_hit for x in find_passages(docs, items).collect()} == {1: 0, 2: 10}


def test_long_white_space_is_tokenised(spark):
    folder, text = os.environ["TOKENIZER_DIR"], "a" + " " * 1_000_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, text), (2, "b")], "doc_id long, text string")
    pieces = tokenised_pieces(docs, folder, "byte_bpe_50k").withColumn("row", F.lit("kept"))
    placed = pack_pieces(pieces).where("doc_id = 1 and row = 'kept'").orderBy("piece").collect()
    ids = b"".join(x["ids"] for x in placed)
    assert ids == b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(text, add_special_tokens=False).ids, 0])


def test_packing_keeps_every_token_in_place(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = made_up(3)
    expected = {x[0]: [*tokenizer.encode(x[1] or "", add_special_tokens=False).ids, 0] for x in rows}
    docs = spark.createDataFrame(rows, DOCS).dropDuplicates(["doc_id"])
    pieces = pack_pieces(tokenised_pieces(docs, folder, "byte_bpe_50k", 256), 256).toPandas()
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        joined = b"".join(own["ids"])
        assert [int.from_bytes(joined[x : x + 4], "little") for x in range(0, len(joined), 4)] == expected[doc_id]
        assert (own["length"].iloc[1:] == 256).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 256
    least = fewest_sequences(pieces["length"].to_numpy(), 256)
    assert set(pieces["doc_id"]) == set(expected) and least <= pieces["sequence_id"].nunique() <= 1.02 * least + 1
    assert pack_pieces(spark.createDataFrame([], "length long")).count() == 0


def test_shards_are_even_and_keep_links_together(spark):
    rows = spark.range(1000).selectExpr("monotonically_increasing_id() as row", "id")
    links = rows.selectExpr("row", "case when id < 400 then -1 when id < 700 then id div 3 end as hub").where("hub is not null")
    shards = balanced_shards(rows, links, 7).toPandas()
    sizes = shards.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert len(shards) == 1000 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all()
    own = links.toPandas().merge(shards, on="row").groupby("hub")["shard"].nunique()
    assert (own.drop(-1) > 1).sum() <= 7 and own[-1] <= 5
    assert balanced_shards(rows.limit(0), links.limit(0), 7).count() == 0


def test_shards_cut_only_groups_that_fit_nowhere(spark):
    rows = spark.range(6000).selectExpr("monotonically_increasing_id() as row", "id")
    hub = "case when id < 2000 then -1 when id < 5000 then id div 20 when id < 5900 then id div 3 end"
    links = rows.selectExpr("row", f"{hub} as hub").where("hub is not null")
    own = links.toPandas().merge(balanced_shards(rows, links, 16).toPandas(), on="row").groupby("hub")["shard"].nunique()
    assert own[-1] == 6 and (own.drop(-1) == 1).all()


def test_groups_move_to_the_shard_of_most_members(spark):
    rows = spark.range(8000).selectExpr("monotonically_increasing_id() as row", "id")
    shards = balanced_shards(rows, rows.where("id < 2400").selectExpr("row", "id div 3 as hub"), 8)
    begun = rows.where("id < 2400").selectExpr("row", "id div 3 as hub", "int(pmod(xxhash64(row), 8)) as first")
    found = begun.join(shards, "row").toPandas()
    majority = found.groupby("hub")["first"].agg(lambda x: x.mode()[0] if x.nunique() < 3 else -1)
    moved = found.groupby("hub")["shard"].agg(["nunique", "first"])
    assert (moved["nunique"] == 1).all()
    assert (moved["first"] == majority)[majority >= 0].mean() > 0.8


def test_shards_keep_chains_of_links_together(spark):
    rows = spark.range(1200).selectExpr("monotonically_increasing_id() as row", "id")
    chains = rows.where("id < 600").selectExpr("row", "explode(array(id, if(id % 6 = 5, id, id + 1))) as hub").distinct()
    ring = rows.where("id >= 600 and id < 1000").selectExpr("row", "explode(array(id div 10, 60 + (id div 10 + 1) % 40)) as hub")
    ring = ring.selectExpr("row", "hub + 10000 as hub")
    shards = balanced_shards(rows, chains.unionAll(ring), 6).toPandas()
    assert len(shards) == 1200 and (shards.groupby("shard")["slot"].count() == 200).all()
    own = rows.toPandas().merge(shards, on="row").set_index("id")["shard"]
    assert all(own[x : x + 5].nunique() == 1 for x in range(0, 600, 6))
    assert sum(own[x : x + 9].nunique() > 1 for x in range(600, 1000, 10)) <= 10


def test_chains_of_centres_make_no_large_family(spark):
    # Each node shares a key with the next one; the last three stand apart from the chain.
    chain = [(node, centre) for centre in range(100) for node in (centre, centre + 1)]
    apart = spark.createDataFrame([*chain, (200, 200), (201, 200), (202, 200)], "node long, centre long")
    found = {}
    for node, family in families(apart, largest=10).collect():
        found.setdefault(family, []).append(node)
    assert max(map(len, found.values())) == 3
    assert sorted(sorted(x) for x in found.values()) == [*([i, i + 1] for i in range(100)), [200, 201, 202]]
    whole = {family for _, family in families(apart, largest=101).collect()}
    assert whole == {0, 200}
