"""Resampling, benchmark passages and token alignment against plain versions.
All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gustline.llm.alignment import align_documents
from gustline.llm.bpe import byte_letters
from gustline.llm.contamination import contaminated_documents
from gustline.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = "sun rain wind Cloud SNOW frost über Ünder 12 x é".split()


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def made_up_texts(n, seed):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(VOCABULARY) + rng.choice(["", ",", " -"]) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [None, "", "...", texts[0], texts[0], *texts, " ".join(VOCABULARY * 300)]


def tables(spark, benchmark):
    docs = list(enumerate(made_up_texts(60, 1)))
    # An extra column whose name an operator might use itself.
    return docs, spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, own string").repartition(3), \
        spark.createDataFrame(benchmark, "item_id string, text string")


def test_resampling_draws_the_highest_scores(spark):
    target = [("a", "rain rain wind"), ("b", None), ("c", "über 12 frost frost Snow")]
    docs, frame, items = tables(spark, target)

    def runs(text):
        w = words_of(text)
        return [crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for _, text in rows for b in runs(text)) for rows in (docs, target))
    S, T = s.total(), t.total()
    wanted = {}
    for i, text in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in runs(text))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        wanted[i] = [len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = [i for i, text in docs if len(words_of(text)) >= 20]
    for rank, i in enumerate(sorted(able, key=lambda i: (-wanted[i][2], i))[:len(able) * 20 // 100], 1):
        wanted[i][3] = rank
    # Few frequent words, so that rare ones are met too.
    for frequent in (4, 1000):
        got = resample(frame, items, percent=20, frequent=frequent).collect()
        assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == wanted
    assert resample(frame.limit(0), items).count() == 0


def test_passages_cover_the_words_of_every_occurrence(spark):
    texts = made_up_texts(60, 1)
    long = words_of(texts[-1])
    benchmark = [("a", texts[8]), ("b", "rain, WIND"), ("b", "frost frost"), ("c", None), ("d", "never met words"),
                 ("e", " ".join(long[3:40])), (None, "über über")]
    docs, frame, items = tables(spark, benchmark)
    passages = defaultdict(set)
    for item, text in benchmark:
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            passages[tuple(w[i:i + 10])].add(item)
    wanted = {}
    for i, text in docs:
        w, hit, found = words_of(text), set(), set()
        for p, of in passages.items():
            for at in range(len(w) - len(p) + 1):
                if tuple(w[at:at + len(p)]) == p:
                    hit.update(range(at, at + len(p)))
                    found |= of - {None}
        wanted[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    got = contaminated_documents(frame, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == wanted
    assert contaminated_documents(frame.limit(0), items).count() == 0


def test_tokens_align_where_both_end(spark):
    names = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs, frame, _ = tables(spark, [("a", "b")])
    extra = ["  two  spaces ", "line\n\nbreaks\tand tabs", "日本語 🙂 naïve", "<|endoftext|> <s> </s>", "x" * 300, "▁ marks"]
    docs += [(1000 + i, t) for i, t in enumerate(extra)]
    frame = frame.unionByName(spark.createDataFrame([(i, t, "x") for i, t in docs[-len(extra):]], frame.schema))
    a, b = Tokenizer.from_file(names[0]), SentencePieceProcessor(model_file=names[1])
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(byte_letters())}

    def ends(tokens):
        at, out = 0, []
        for i, token in tokens:
            at += len(token)
            out.append((at, i))
        return out

    aligned, counts = {}, Counter()
    for i, text in docs:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        side_a = [(t, bytes(letters[c] for c in a.id_to_token(t))) for t in ids_a]
        pieces = [(t, b.id_to_piece(t)) for t in ids_b]
        side_b = [(t, bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode()) for t, p in pieces]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (side_a, side_b)):
            aligned[i] = None
            continue
        left, right = ends(side_a), ends(side_b)
        both = sorted({e for e, _ in left} & {e for e, _ in right})
        groups = [tuple([str(t) for e, t in side if start < e <= end] for side in (left, right)) for start, end in zip([0, *both], both)]
        links = [(dict(left)[e], dict(right)[e]) for e in both]
        counts.update(links)
        aligned[i] = (len(left), len(right), links, ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    wanted = {i: (0, 0, 0, 0, 0, 0, "") if v is None else
              (v[0], v[1], len(v[2]), len(v[2]), sum(counts[p] == best[p[1]] for p in v[2]), sum(counts[p] for p in v[2]),
               hashlib.sha256(v[3].encode()).hexdigest()) for i, v in aligned.items()}
    assert sum(v is not None for v in aligned.values()) > 50
    got = align_documents(frame, *names).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got} == wanted
    assert align_documents(frame.limit(0), *names).count() == 0
