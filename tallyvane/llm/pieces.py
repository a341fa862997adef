"""Sampled SentencePiece encoding for subword regularisation, and lossless decoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyvane.llm import arrays
from tallyvane.llm.piece_lattice import Lattice, PathSampler
from tallyvane.llm.rows import use_small_batches

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class Vocabulary:
    """Vocabulary of a SentencePiece model with byte fallback. Executors do not need the model file.

    Unigram model scores are log probabilities. BPE models only rank their pieces, so probabilities
    are estimated with Zipf's law. Text is never normalised, since normalisation is irreversible.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_bytes = {piece_id: piece for piece, piece_id in pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self.spellings = pa.array([id_to_bytes.get(i, b"") for i in range(len(model))])
        self.lattice = Lattice(pieces, byte_ids, len(model))
        self.adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        scores = np.array([model.get_score(piece_id) for piece_id in pieces.values()])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.full(len(model), scores.min())
        self.log_probabilities[list(pieces.values())] = scores

    def prefixed(self, texts: pa.Array) -> pa.Array:
        """Prepend a space to non-empty texts if the model uses a dummy prefix, as most do."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.adds_space:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, byte_offsets = arrays.to_bytes_and_offsets(
            self.spellings.take(ids.flatten())
        )
        list_offsets = np.append(
            0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        )
        decoded = arrays.from_bytes_and_offsets(data, byte_offsets[list_offsets])
        if self.adds_space:
            unprefixed = pc.binary_replace_slice(decoded, 0, 1, "")
            decoded = pc.if_else(pc.starts_with(decoded, " "), unprefixed, decoded)
        return pc.if_else(ids.is_valid(), decoded, None)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add sampled ``token_ids`` and a ``lossless`` flag for whether they decode to the input text.

    Segmentations are sampled in proportion to their probability raised to ``alpha``; 0 samples
    uniformly. Sampling is deterministic given the text, row key and ``seed``, so task retries and
    duplicate rows give the same result. Pass the epoch as the seed to resample every epoch.

    Null text yields null, empty text yields no ids, and long text is never truncated. Null keys
    are treated like any other key. Strings such as ``</s>`` are encoded as plain text. Existing
    output columns are overwritten, and an empty input returns an empty DataFrame.
    """
    use_small_batches(docs.sparkSession)
    weights = alpha * vocabulary.log_probabilities

    @F.arrow_udf("token_ids array<int>, lossless boolean")
    def sample_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        sampler = PathSampler(vocabulary.lattice, weights)
        for batch, seeds in batches:
            for rows in arrays.iter_text_slices(batch):
                texts = batch[rows]
                flat, offsets = sampler.sample(
                    vocabulary.prefixed(texts), seeds[rows].to_numpy()
                )
                ids = pa.ListArray.from_arrays(offsets, flat, mask=texts.is_null())
                lossless = pc.equal(
                    vocabulary.spell(ids), texts.cast(pa.binary())
                ).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["token_ids", "lossless"]
                )

    encoded = sample_pieces(
        text_column, F.xxhash64(F.lit(seed), F.col(key_column).cast("string"))
    )
    return docs.withColumns(
        {"token_ids": encoded["token_ids"], "lossless": encoded["lossless"]}
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_column``, overwriting it if it exists.

    A null list yields null. Null and control ids are skipped, invalid UTF-8 is replaced with
    U+FFFD, and an out-of-vocabulary id raises an error.
    """
    use_small_batches(df.sparkSession)

    @F.arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        byte_strings = vocabulary.spell(ids).to_pylist()
        texts = [
            None if raw is None else raw.decode(errors="replace")
            for raw in byte_strings
        ]
        return pa.array(texts, pa.string())

    return df.withColumn(text_column, decode_pieces(ids_column))
