"""Token IDs must match the reference tokenizer, and chunks must pack into few sequences without overlapping."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from recoup.llm import queries
from recoup.llm.packing import (
    GROUPINGS,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from recoup.llm.packing_plan import (
    best_fit_decreasing,
    find_best_plan,
    build_linear_groups,
    find_optimal_configurations,
    plan_runs,
)
from recoup.llm.tokens import resolve_tokenizer_path, with_token_ids
from tests.llm.brute_force import packed_ids
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_first,
    create_edge_case_documents_df,
    load_document_rows,
)
from tests.support import create_df_from_tuples, rows

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_BPE_FILE)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def iter_reference_chunks(documents, capacity):
    for doc_id, text in documents:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        stops = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, stop) in enumerate(
            zip([0, *stops], stops, strict=False)
        ):
            yield doc_id, chunk_index, start, stop - start, packed_ids(ids[start:stop])


def check_and_get_sequence_sizes(packed_df):
    """Assert that the chunks in each sequence are contiguous and return the token count per sequence."""
    sizes = Counter()
    for sequence_id, offset, length in rows(
        packed_df.select("sequence_id", "offset", "length").dropna()
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return [sizes[sequence_id] for sequence_id in range(len(sizes))]


def test_token_ids_match_reference_for_mixed_whitespace_and_symbols(spark):
    rng = random.Random(0)
    fragments = [*"    \n\t  　\x85\x1fa1'.é漢🙂àŠ", "'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3_000)]
    actual = rows(
        with_token_ids(create_documents_df(spark, enumerate(texts)), TOKENIZER_PATH)
    )
    assert [ids for _, _, ids in actual] == [
        packed_ids(TOKENIZER.encode(text).ids) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_ids(
            create_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_chunks_packs_and_assembles_edge_case_documents(spark):
    packed_df = pack_chunks(
        split_into_chunks(
            with_token_ids(create_edge_case_documents_df(spark), TOKENIZER_PATH),
            capacity=64,
        ),
        capacity=64,
    )
    assert rows(packed_df.drop("sequence_id", "offset")) == sort_nulls_first(
        iter_reference_chunks(EDGE_CASE_ROWS, 64)
    )
    sequences = [ids for _, ids, _ in rows(assemble_sequences(packed_df))]
    assert [len(ids) // 4 for ids in sequences] == check_and_get_sequence_sizes(
        packed_df
    )
    assert max(map(len, sequences)) == 4 * 64
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_df.collect()
    )


def test_empty_chunks_get_null_offset_and_extra_columns_are_preserved(spark):
    schema = {"length": "int", "piece": "string", "rank": "int", "offset": "string"}
    values = [(length, "extra", 7, "replaced") for length in (None, 0, 5, 5)]
    packed_df = pack_chunks(
        create_df_from_tuples(spark, schema, values), capacity=10
    ).select("length", "piece", "rank", "offset")
    assert rows(packed_df) == [
        (None, "extra", 7, None),
        (0, "extra", 7, None),
        (5, "extra", 7, 0),
        (5, "extra", 7, 5),
    ]
    assert rows(pack_chunks(create_df_from_tuples(spark, schema, []))) == []
    with pytest.raises(ValueError, match="2 pieces are longer"):
        pack_chunks(create_df_from_tuples(spark, schema, values), capacity=4)


def test_linear_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({9: 1, 8: 3, 7: 1, 5: 3}, groups=3)
    members_by_size = {size: list(members) for size, members in groups.items()}
    assert members_by_size == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 2)],
    }


def test_configurations_beat_best_fit_on_its_worst_case():
    # Johnson's worst case: best-fit decreasing uses 11 bins for every 9 in the optimal packing.
    counts = {510: 600, 270: 600, 260: 600, 230: 1_200}
    configurations = find_optimal_configurations(
        np.array(list(counts)), np.array(list(counts.values()), float), 1_000
    )
    assert {tuple(copies) for copies, _ in configurations} == {
        (1, 0, 1, 1),
        (0, 2, 0, 2),
    }
    assert sum(run.count for run in best_fit_decreasing([], counts, 1_000)) == 1_100
    assert sum(run.count for run in find_best_plan(counts, 1_000, GROUPINGS)) <= 901


@pytest.mark.parametrize("seed", range(20))
def test_plan_preserves_chunk_counts_at_any_scale(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 300)
    counts = {
        rng.randint(1, capacity): rng.randint(1, 10 ** rng.randint(0, 11))
        for _ in range(rng.randint(1, 80))
    }
    runs = plan_runs(counts, capacity, rng.randint(1, 60), rng.random() / 2)
    packed_counts = Counter()
    for run in runs:
        assert run.count > 0 and 0 < run.used <= capacity
        packed_counts.update(
            {length: copies * run.count for length, copies in run.lengths.items()}
        )
    assert packed_counts == counts


def test_job_packing_overhead_is_within_half_a_percent(spark, medium_dir):
    documents = load_document_rows(spark, medium_dir)
    packed_df = queries.packed_documents(spark, medium_dir)
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in iter_reference_chunks(documents, 2_048)
    ]
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    sizes = check_and_get_sequence_sizes(packed_df)
    assert max(sizes) <= 2_048
    assert len(sizes) <= 1.005 * math.ceil(sum(sizes) / 2_048)
