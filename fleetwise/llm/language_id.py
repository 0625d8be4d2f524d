"""Language of a text by compression.

For each language a dictionary of raw text is given to zstandard. A text's words
are encoded with each; the language whose dictionary gives the smallest result is
the prediction, and a narrow margin to the next one marks it as unsure. Long
texts are encoded in pieces, so that each piece is matched with the dictionary
more than with the text itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.words import LOWER

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_LETTERS = bytes(LOWER[c] if c > 127 or chr(c).isalpha() else 32 for c in range(256))
PIECE = 3000


def _words(text: str) -> bytes:
    """The text in lower case without ASCII digits, signs and repeated spaces."""
    return b" ".join(text.encode().translate(_LETTERS).split())


def language_dictionaries(labelled: DataFrame, documents: int = 200, size: int = 100_000) -> dict[str, bytes]:
    """One dictionary of raw text per language, the most frequent first, from rows with text and lang.

    Fitted on a bounded sample: about `documents` texts of each language, chosen
    by a hash of the text, which share `size` bytes evenly. Rows with a null or
    empty text or a null lang are ignored; so are copies of a text, also when counting
    how many texts a language has. Texts are chosen while the table is scanned, so only
    those chosen are moved.
    """
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text <> ''")
    key = F.xxhash64("text", F.lit(1))
    part = F.pmod(key, F.lit(1 << 30)) / F.lit(float(1 << 30))
    counted = rows.groupBy("lang").agg(
        F.count("*").alias("n"), F.approx_count_distinct(key, 0.02).alias("texts"), F.min(part).alias("least")
    )
    counts = {r["lang"]: r for r in counted.collect()}
    if not counts:
        return {}
    # at least the text with the least hash, so that no language goes without a dictionary
    limits = F.create_map(*[F.lit(v) for lang, r in counts.items() for v in (lang, max(r["least"], documents / r["texts"]))])
    chosen = rows.where(part <= limits[F.col("lang")])
    share = size // documents
    # each text gives a run from its middle, where headers and footers are rare
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - share) / 2)).cast("int")
    pieces = chosen.select("lang", F.substring("text", middle, F.lit(share)).alias("piece")).distinct()
    gathered = pieces.groupBy("lang").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    ordered = sorted(gathered.collect(), key=lambda r: (-counts[r["lang"]]["n"], r["lang"]))
    return {r["lang"]: _words(" ".join(r["pieces"])) for r in ordered}


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], level: int = 6, margin: float = 0.02) -> DataFrame:
    """Predict the language of each text from the text alone.

    docs needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, lang_pred, score (0 to 1: the share of the total saving over
    the next best language) and sure (false where the best result is less than
    `margin` smaller than the next). A null text, one without a letter, and any
    text when no language is known get "und" and score 0. Equal sizes go to the
    language that comes first in `dictionaries`.
    """
    sent = docs.sparkSession.sparkContext.broadcast(list(dictionaries.items()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        coders = []
        for lang, data in sent.value:
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            coders.append((lang, zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False)))

        def predict(text: str | None) -> tuple[str, float, bool]:
            if not coders or text is None or not _LETTER.search(text):
                return UNDETERMINED, 0.0, False
            words = _words(text)
            pieces = [words[i : i + PIECE] for i in range(0, len(words), PIECE)]
            sizes = sorted(((sum(len(coder.compress(p)) for p in pieces), lang) for lang, coder in coders), key=lambda s: s[0])
            if len(sizes) == 1:
                return sizes[0][1], 1.0, True
            gap = 1 - sizes[0][0] / sizes[1][0]
            return sizes[0][1], min(1.0, gap / (gap + margin)), gap >= margin

        for batch in batches:
            found = pd.DataFrame([predict(t) for t in batch["text"]], columns=["lang_pred", "score", "sure"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield found

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double, sure boolean")
