"""Convert model input text to subword ids, attention masks and mean embeddings, without a shuffle."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, size
from tokenizers.models import WordPiece

from fakesift.kernels import arrays, words
from fakesift.sources.frames import collect_small_table

SEQUENCE_LENGTH = 512
MAX_WORD_LENGTH = 100
PAD_TOKEN = "[PAD]"
UNK_TOKEN = "[UNK]"
CLS_TOKEN = "[CLS]"
SEP_TOKEN = "[SEP]"

# Vocabulary size depends on the model, not the data. The largest published vocabularies have about 500,000 tokens.
MAX_PIECES = 1_000_000


class SubwordTokenizer:
    """Greedy longest-match tokenizer backed by a table of ``piece``, ``token_id`` and, optionally, ``embedding``."""

    def __init__(self, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH):
        self.length = length
        self._context = vocabulary.sparkSession.sparkContext
        self._table = collect_small_table(
            vocabulary, MAX_PIECES, "the subword vocabulary"
        ).sort_by("token_id")
        # Tasks use row indices, which, unlike token ids, are guaranteed to be contiguous and unique.
        self._row_of = {
            token: index for index, token in enumerate(self._table["piece"].to_pylist())
        }
        missing_tokens = [
            token
            for token in (PAD_TOKEN, UNK_TOKEN, CLS_TOKEN, SEP_TOKEN)
            if token not in self._row_of
        ]
        if missing_tokens:
            raise ValueError(
                f"the subword vocabulary lacks {', '.join(missing_tokens)}"
            )
        wordpiece = WordPiece(
            self._row_of, unk_token=UNK_TOKEN, max_input_chars_per_word=MAX_WORD_LENGTH
        )
        self._wordpiece = self._context.broadcast(wordpiece)

    @property
    def token_ids(self) -> np.ndarray:
        """All token ids, in ascending order."""
        return self._table["token_id"].to_numpy()

    @property
    def padding_id(self) -> int:
        """The id of the padding token."""
        return int(self.token_ids[self._row_of[PAD_TOKEN]])

    @property
    def embeddings(self) -> np.ndarray:
        """The embedding matrix, with one row per token in :attr:`token_ids` order."""
        if "embedding" not in self._table.column_names:
            raise ValueError(
                "the subword vocabulary has no embeddings, so texts need a pretrained encoder"
            )
        column = self._table["embedding"].combine_chunks()
        return arrays.to_matrix(column, len(column[0]))

    def unpadded_ids(self, text: Column) -> Column:
        """Return the token ids of ``[CLS]``, the text truncated to fit, and ``[SEP]``, without padding."""
        tokenize = self._sequencer()
        token_ids = self._context.broadcast(self.token_ids)

        @arrow_udf("array<bigint>")
        def subword_ids(texts: pa.Array) -> pa.Array:
            offsets, token_indices = tokenize(texts)
            return arrays.to_lists(
                offsets, pa.array(token_ids.value[token_indices], pa.int64())
            )

        return subword_ids(text)

    def with_tokens(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``input_ids`` and ``attention_mask`` padded to the sequence length, and the unpadded ``n_tokens``."""
        pad_length = f"{self.length} - size(_ids)"
        token_columns = {
            "input_ids": expr(
                f"concat(_ids, array_repeat({self.padding_id}L, {pad_length}))"
            ),
            "attention_mask": expr(
                f"concat(array_repeat(1, size(_ids)), array_repeat(0, {pad_length}))"
            ),
            "n_tokens": size("_ids"),
        }
        return (
            df.withColumn("_ids", self.unpadded_ids(text))
            .withColumns(token_columns)
            .drop("_ids")
        )

    def piece_counts(self, text: Column) -> Column:
        """Return a struct of the token counts ``n_pieces`` and ``n_unknown``, before truncation."""
        wordpiece = self._wordpiece
        unk_index = self._row_of[UNK_TOKEN]

        @arrow_udf("n_pieces bigint, n_unknown bigint")
        def count_pieces(texts: pa.Array) -> pa.Array:
            token_indices = words.tokenize_subwords(texts, wordpiece.value)
            offsets = arrays.list_offsets(token_indices).astype(np.int64)
            unk_cumsum = arrays.lengths_to_offsets(
                token_indices.flatten().to_numpy() == unk_index
            )[offsets]
            return pa.StructArray.from_arrays(
                [np.diff(offsets), np.diff(unk_cumsum)], ["n_pieces", "n_unknown"]
            )

        return count_pieces(text)

    def mean_embedding(self, text: Column) -> Column:
        """Return a struct of ``n_tokens`` and ``text_vector``, the mean embedding over non-padding positions."""
        tokenize = self._sequencer()
        embeddings = self._context.broadcast(self.embeddings)

        @arrow_udf("n_tokens int, text_vector array<double>")
        def embed_text(texts: pa.Array) -> pa.Array:
            offsets, token_indices = tokenize(texts)
            vectors = arrays.from_matrix(
                words.mean_embeddings(offsets, token_indices, embeddings.value)
            )
            return pa.StructArray.from_arrays(
                [np.diff(offsets).astype(np.int32), vectors],
                ["n_tokens", "text_vector"],
            )

        return embed_text(text)

    def _sequencer(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that tokenizes texts, truncates them and adds special tokens.

        The closure does not capture ``self``, so it can be serialized and sent to executors.
        """
        wordpiece, length = self._wordpiece, self.length
        cls_index = self._row_of[CLS_TOKEN]
        sep_index = self._row_of[SEP_TOKEN]
        return lambda texts: words.truncate_and_add_special_tokens(
            words.tokenize_subwords(texts, wordpiece.value),
            length,
            cls_index,
            sep_index,
        )


def truncation_summary(
    token_counts: DataFrame, group_column: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Summarize truncation and padding per group, given rows with ``n_pieces`` and ``n_unknown``."""
    max_text_tokens = length - 2
    return token_counts.groupBy(group_column).agg(
        expr("count(*) AS n_listings"),
        expr(f"count_if(n_pieces > {max_text_tokens}) AS n_truncated"),
        expr("sum(n_pieces) AS n_pieces"),
        expr("sum(n_unknown) AS n_unknown"),
        expr(f"sum(greatest(n_pieces - {max_text_tokens}, 0)) AS n_cut"),
        expr(
            f"sum(greatest({max_text_tokens} - n_pieces, 0)) / ({length} * count(*)) AS padding_share"
        ),
    )
