"""Pack conversations for training as prefix trees of tokens.

Conversations are sorted by their turns, so those with the same first turns stand together. The
first of them that has a turn emits it; a later one adds only the turns in which it differs, as a
branch. That is the depth-first order of the tree. A branch carries the position ids that its tokens
have in the conversation, and the stretches of its ancestors, which are all that it may attend to
besides itself.

In the template a turn is ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``. A text
that contains ``<|`` gets a backslash between the two characters, one more if it has some there
already; that is undone when reading.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsearch.llm.tables import read, with_running_total, written

START, END = "<|im_start|>", "<|im_end|>"
#: How the tokenizer's vocabulary splits a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=PIECES, mergeable_ranks=known, special_tokens={START: len(known), END: len(known) + 1})


def format_chats(turns: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """``turns`` has conv_id, turn, role and text; ``tokenizer`` is the path of a file of token ranks.

    The first table has a row per ``branch``: ``depth`` (of its first turn, from 0), ``start`` (in the
    stream of all tokens), ``tokens``, ``position_ids``, ``loss_mask`` (true for the texts of
    assistant turns) and ``attends``, the (start, end) of its ancestors in the stream. The second
    has for each ``conv_id`` its ``parts``: (last depth, branch) in order.

    Turns are ordered by turn, role and text, nulls first. A null role or text is empty, and
    repeated rows are turns of their own. Of equal conversations only the first has a branch."""
    spark = turns.sparkSession
    with open(tokenizer, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    said = turns.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("said"))
    digest = lambda keys, t: F.md5(F.concat_ws(":", F.element_at(keys, -1), F.length(t["role"]), t["role"], t["text"]).cast("binary"))
    chain = F.aggregate("said", F.array(F.lit("")), lambda keys, t: F.concat(keys, F.array(digest(keys, t))))
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    chats = written(chats.withColumn("keys", F.slice(chain, 2, F.size("said"))), "chats")  # a key stands for all turns so far

    ranked = written(with_running_total(chats.select("conv_id", "keys"), ["keys", "conv_id"], F.lit(1), "rank"), "ranked")
    steps = ranked.select("conv_id", "rank", F.posexplode("keys").alias("depth", "key"))
    owners = steps.groupBy("key").agg(F.min("rank").alias("branch"), F.min("depth").alias("depth"))
    texts = chats.select(F.explode(F.arrays_zip("keys", "said")).alias("s")).select(
        F.col("s.keys").alias("key"), "s.said.role", "s.said.text").dropDuplicates(["key"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoded = _encoding(ranks.value).encode_ordinary
        start = len(ranks.value.splitlines())
        for batch in batches:
            rows = []
            for key, role, text in batch.itertuples(index=False):
                # a role is one line, so line feeds and the like in it are written as escapes
                head, body = encoded(escape(role.encode("unicode_escape").decode()) + "\n"), encoded(escape(text))
                tail = [start + 1, *encoded("\n")]
                mask = [False] * (len(head) + 1) + [role == "assistant"] * len(body) + [False] * len(tail)
                rows.append((key, [start, *head, *body, *tail], mask))
            yield pd.DataFrame(rows, columns=["key", "tokens", "mask"])

    nodes = written(texts.mapInPandas(encode, "key string, tokens array<int>, mask array<boolean>").join(owners, "key"), "nodes")
    branches = nodes.groupBy("branch").agg(F.sort_array(F.collect_list(F.struct("depth", "tokens", "mask"))).alias("own"))
    lengths = nodes.groupBy("branch").agg(F.sum(F.size("tokens")).alias("length"))
    starts = with_running_total(lengths, ["branch"], F.col("length"), "start").select("branch", "start")
    so_far = Window.partitionBy("branch").orderBy("depth")
    ends = nodes.select("branch", "depth", F.sum(F.size("tokens")).over(so_far).alias("length")).join(starts, "branch")
    ends = written(ends.select("branch", F.col("depth").alias("last"), "start", (F.col("start") + F.col("length")).alias("end")), "ends")

    parts = steps.join(nodes.select("key", "branch"), "key").groupBy("rank", "conv_id", "branch").agg(F.max("depth").alias("last"))
    parts = written(parts, "parts")
    above = parts.where("rank <> branch").join(ends, ["branch", "last"]).groupBy(F.col("rank").alias("branch")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("attends"), F.sum(F.col("end") - F.col("start")).alias("before"))
    before = F.coalesce("before", F.lit(0).cast("long"))
    tree = branches.join(starts, "branch").join(above, "branch", "left").select(
        "branch", F.col("own")[0]["depth"].alias("depth"), "start", F.flatten("own.tokens").alias("tokens"),
        F.sequence(before, before + F.size(F.flatten("own.tokens")) - 1).alias("position_ids"),
        F.flatten("own.mask").alias("loss_mask"), F.coalesce("attends", F.array().cast("array<struct<start: long, end: long>>")).alias("attends"))
    return tree, parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("last", "branch"))).alias("parts"))


def read_chats(tree: DataFrame, leaves: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation as its tokens say: ``conv_id`` and ``turns``, an array of (depth, role, text,
    trained, chars); ``trained`` is the text under the loss mask, ``chars`` the length as formatted."""
    with open(tokenizer, "rb") as file:
        ranks = tree.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, start = _encoding(ranks.value), len(ranks.value.splitlines())
        text = lambda tokens: encoding.decode_bytes(tokens.tolist()).decode()
        for batch in batches:
            rows = []
            for branch, depth, tokens, mask in batch.itertuples(index=False):
                cuts = np.flatnonzero(tokens == start)[1:]
                for turn, trained in zip(np.split(tokens, cuts), np.split(mask.astype(bool), cuts)):
                    whole = text(turn)
                    role, _, rest = whole.removeprefix(START).partition("\n")
                    rows.append((branch, depth, unescape(role).encode().decode("unicode_escape"),
                                 unescape(rest.removesuffix(END + "\n")), unescape(text(turn[trained])), len(whole)))
                    depth += 1
            yield pd.DataFrame(rows, columns=["branch", "depth", "role", "text", "trained", "chars"])

    said = tree.select("branch", "depth", "tokens", "loss_mask").mapInPandas(
        decode, "branch long, depth int, role string, text string, trained string, chars long")
    first = lambda part, i: F.when(i == 0, 0).otherwise(F.col("parts")[i - 1]["last"] + 1)
    spans = F.transform("parts", lambda part, i: F.struct(part["branch"].alias("branch"), F.sequence(first(part, i), part["last"]).alias("depths")))
    steps = leaves.select("conv_id", F.explode(spans).alias("span")).select("conv_id", "span.branch", F.explode("span.depths").alias("depth"))
    return steps.join(said, ["branch", "depth"]).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("depth", "role", "text", "trained", "chars"))).alias("turns"))


def chat_digests(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations as trees, read them back, and describe each by counts and digests.

    ``tokenizer`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    chats = read_chats(*format_chats(turns, tokenizer), tokenizer)
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("turns.trained", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), sha256(lines).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), sha256(trained).alias("loss_sha256"),
        F.aggregate("turns.chars", F.lit(0).cast("long"), lambda n, c: n + c).alias("formatted_chars"))


def chats_as_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of every conversation, read back from its tree."""
    return chat_digests(read(spark, data_dir, "conversations"))
