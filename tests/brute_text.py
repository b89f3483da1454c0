"""Plain-Python versions of the text rules, used as brute-force checks."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import regex

TOKEN = regex.compile(r"\p{L}+|\p{Nd}+|([^\p{L}\p{Nd}\s])\1*")


def lines(folder, file=None):
    rows = pq.read_table(f"{folder}/corpus_lines.parquet").to_pylist()
    return [r for r in rows if file is None or r["file"] == file]


def split_pieces(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(".")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(sentence: str) -> list[str]:
    return [m.group(0) for m in TOKEN.finditer("SENTENCESTART " + sentence + " SENTENCEEND")]


def corpus_tokens(folder, file=None):
    out = {}
    for r in lines(folder, file):
        for pos, s in enumerate(split_pieces(r["text"])):
            out[(r["line_id"], pos)] = tokens_of(s)
    return out


def dictionary(folder, vocab_size=4000):
    counts = Counter()
    for toks in corpus_tokens(folder, "train.txt").values():
        counts.update(toks)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    kept = order[:vocab_size]
    k = len(kept)
    index = {w: k - (i + 1) for i, (w, _) in enumerate(kept)}
    return counts, index


def ascii_words(text: str, min_length: int = 3) -> list[str]:
    spaced = "".join(c if ("a" <= c <= "z" or "A" <= c <= "Z") else " " for c in text).lower()
    return [w for w in spaced.split() if len(w) >= min_length]


def posts(folder):
    rows = pq.read_table(f"{folder}/posts.parquet").to_pylist()
    groups = sorted({r["newsgroup"] for r in rows})
    label = {g: i + 1 for i, g in enumerate(groups)}
    out = {}
    for r in rows:
        name = r["file_name"]
        if not (name and all("0" <= c <= "9" for c in name)) or r["body"] is None:
            continue
        text = r["body"].decode("latin-1").replace("\r\n", "\n").replace("\r", "\n")
        if text.endswith("\n"):
            text = text[:-1]
        out[r["post_id"]] = (r["newsgroup"], label[r["newsgroup"]], text)
    return out
