"""Token counts of texts of any length, equal to those of one long encoding.

A huge text is encoded in overlapping chunks.  The splitter in front of the merges
looks only ahead, so once two encodings start a word at the same place, they agree
from there on.  Neighbouring chunks are spliced at such a place in their overlap,
short of the end of the first, where its cut could still show.  If an overlap holds
none, it is widened.

Other texts share most of their words, so a word that comes again is encoded once and its
number of tokens added up from then on.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from partnerlens.llm.common import read_table

TOKENIZER = "byte_bpe_50k.json"
CHUNK = 50_000
OVERLAP = 400
# Words that must follow a splice in the first chunk.
CLEARANCE = 3
LIMIT = 512
# Texts that are encoded at a time, and words whose number of tokens is remembered.
TOGETHER = 32
REMEMBERED = 50_000
# Words with the white space before them.  The control characters \x1c to \x1f are white
# space to Python but not to the splitter.
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
WHOLE = re.compile(r"(?s).+")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _word_starts(loaded: Tokenizer, text: str, at: int) -> tuple[dict[int, int], int]:
    """Position in the whole text -> tokens before it, for each word of a chunk that
    starts at ``at``; and the number of tokens of the chunk."""
    encoding = loaded.encode(text, add_special_tokens=False)
    starts, last = {}, (None, None)
    for n, (word, offset, token) in enumerate(zip(encoding.word_ids, encoding.offsets, encoding.ids)):
        if (word, None) != last:
            starts[at + offset[0]] = n
        last = (word, None)
    return starts, len(encoding)


def count_tokens(loaded: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text`` without added special tokens."""
    clear = max([16, *(len(t.content) for t in loaded.get_added_tokens_decoder().values())])
    total, at, after = 0, 0, 0
    starts, n = _word_starts(loaded, text[:chunk], 0)
    end = min(chunk, len(text))
    while end < len(text):
        wide = overlap
        while True:
            begin = max(at, end - wide)
            next_starts, next_n = _word_starts(loaded, text[begin:begin + chunk + wide], begin)
            own = sorted(starts)[:-CLEARANCE]
            shared = [p for p in own if begin < p <= end - clear and p in next_starts and starts[p] >= after]
            if shared or begin == at:
                break
            wide *= 2
        if not shared:  # one word fills the chunk: take more text at once
            chunk *= 2
            starts, n = _word_starts(loaded, text[at:at + chunk], at)
            end = min(at + chunk, len(text))
            continue
        splice = shared[-1]
        total += starts[splice] - after
        starts, n, at, after = next_starts, next_n, begin, next_starts[splice]
        end = min(begin + chunk + wide, len(text))
    return total + n - after


def _parts(loaded: Tokenizer) -> re.Pattern:
    """What a text can be cut into so that the tokens of the parts are those of the text.

    A byte-level splitter starts anew at white space after a word, so each word stands
    alone.  Other tokenizers, and special strings that reach over white space, can look at
    the words around, so there the text stays whole.
    """
    splitter = loaded.pre_tokenizer
    alone = (isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
             and loaded.normalizer is None
             and not any(t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
                         for t in loaded.get_added_tokens_decoder().values()))
    return WORDS if alone else WHOLE


def count_all(loaded: Tokenizer, texts: list[str]) -> list[int]:
    """Number of tokens of each text without added special tokens."""
    def encoded(some: list[str]) -> list[int]:
        return [len(e) for e in loaded.encode_batch_fast(some, add_special_tokens=False)]

    parts, known, counts = _parts(loaded), {}, []
    for at in range(0, len(texts), TOGETHER):
        words = [parts.findall(t) for t in texts[at:at + TOGETHER]]
        new = [[w for w in own if w not in known] for own in words]
        rest = encoded(["".join(own) for own in new])
        counts += [n + sum([known[w] for w in own if w in known]) for n, own in zip(rest, words)]
        if len(known) < REMEMBERED:
            again = [w for w, n in Counter(chain.from_iterable(new)).items() if n > 1]
            known.update(zip(again, encoded(again)))
    return counts


def counted(docs: DataFrame, path: str, limit: int = LIMIT, id_column: str = "doc_id",
            text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; NULL counts as empty.

    ``path`` is a tokenizer file of the ``tokenizers`` library, which goes to the
    executors.  Special strings inside a text count as that library has them.
    """
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        loaded = tokenizer(SparkFiles.get(name))
        counts = pd.Series(0, index=texts.index, dtype="int64")
        texts = texts.fillna("")
        long = texts.str.len() > CHUNK
        counts[~long] = count_all(loaded, texts[~long].tolist())
        for i in texts.index[long]:
            counts[i] = count_tokens(loaded, texts[i])
        return counts

    body = F.coalesce(docs[text], F.lit(""))
    return (docs.select(docs[id_column].alias("doc_id"), F.octet_length(body).cast("long").alias("n_bytes"),
                        tokens(body).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return counted(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
