import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import flow, mixing, queries
from tests.llm import corpora
from tests.llm.corpora import documents


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_query_meets_redistributed_targets_and_is_deterministic(spark, tmp_path):
    rng = random.Random(7)
    counts = {
        "hot": 900,
        "Z": 5,
        "a": 300,
        "é": 200,
        "😀": 60,
        "￿": 400,
        "": 90,
        None: 150,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randint(0, 40), None, x) for n, x in enumerate(sources)]
    rows.append((-1, None, None, "wordless"))
    results = []
    for n_files in (1, 5):
        data_dir = tmp_path / str(n_files)
        corpora.table(spark, rows).repartition(n_files).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        results.append(
            corpora.collect_by_doc_id(queries.source_mix(spark, str(data_dir)))
        )
    assert results[0] == results[1]

    sizes, selected_words = Counter(), Counter()
    for doc_id, text, _, source in rows:
        sizes[source] += len(corpora.words(text))
        selected_words[source] += results[0][doc_id].taken
    targets = compute_redistributed_targets(sizes)
    assert all(
        abs(selected_words[source] - target) <= 21 for source, target in targets.items()
    )
    for doc_id, text, _, source in rows:
        row = results[0][doc_id]
        size = len(corpora.words(text))
        assert row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        assert row.taken in (0, size, 2 * size)


def test_meets_target_with_long_document_at_selection_cutoff(spark):
    rng = random.Random(8)
    sizes = [
        (source, rng.randint(5, 90)) for source in "abcdefghijkl" for _ in range(100)
    ]
    sizes += [(source, 2500) for source in "abcdefghijkl"]
    docs = corpora.table(
        spark, [(n, "w " * size, None, x) for n, (x, size) in enumerate(sizes)]
    )
    mix = mixing.plan_mix(
        docs, F.array("source"), mixing.assign_cyclic_weights(docs, [1]), budget=1.5
    )
    selected_words = Counter()
    for row in mix.selection.collect():
        assert row.credited in (row.sources, 2 * row.sources)
        selected_words[row.sources[0]] += row.taken
    assert selected_words == pytest.approx(
        {row.source: row.target for row in mix.quotas.collect()}, abs=10
    )


def test_shared_documents_are_assigned_to_avoid_oversampling(spark):
    memberships = (
        ["big"] * 100 + ["big small"] * 80 + ["small"] * 20 + ["unweighted"] * 50
    )
    rows = [(n, f"text number {n}", None, names) for n, names in enumerate(memberships)]
    weights = spark.createDataFrame(
        [("big", 1), ("small", 1), ("absent", 9)], ["source", "weight"]
    )
    mix = mixing.plan_mix(
        corpora.table(spark, rows), F.split("source", " "), weights, budget=0.8
    )

    targets = {row.source: row.target for row in mix.quotas.collect()}
    assert targets == {"big": 300, "small": 300, "absent": 0, "unweighted": 0}
    assignment_counts = Counter(
        (" ".join(r.sources), *r.credited) for r in mix.selection.collect()
    )
    assert assignment_counts == {
        ("big", "big"): 100,
        ("big small", "small"): 80,
        ("small", "small"): 20,
        ("unweighted",): 50,
    }


@pytest.mark.parametrize("seed", range(30))
def test_route_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    arcs = rng.sample(list(product(range(4), range(3))), 6)
    sizes = [rng.randint(1, 2) for _ in range(4)]
    quotas = [rng.randint(0, 6) for _ in range(3)]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pool, source), amount in zip(arcs, amounts):
            outflow[pool] += amount
            inflow[source] += amount
        within_capacity = all(outflow[p] <= 2 * sizes[p] for p in outflow)
        feasible = within_capacity and all(inflow[s] <= quotas[s] for s in inflow)
        cost = sum(
            word / sizes[p] for p in outflow for word in range(1, outflow[p] + 1)
        )
        return feasible, sum(amounts), -cost

    pools, sources = np.array(arcs).T
    [(*_, arc_flows)] = flow.route(
        pools, np.take(sizes, pools), sources, np.take(quotas, sources), 2
    )
    candidate_flows = product(
        *(range(min(2 * sizes[p], quotas[s]) + 1) for p, s in arcs)
    )
    assert score_flow(arc_flows.tolist()) == max(map(score_flow, candidate_flows))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "pool", "copies", "weight", "place"
    )
    mix = queries.plan_default_mix(docs)
    selection = mix.selection.collect()
    mixed_df = mix.documents()
    assert (len(selection), mixed_df.columns) == (len(rows), docs.columns)
    expected = Counter(row.doc_id for row in selection for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert [expected[doc_id] for doc_id in (0, 1, 100, 101, 102)] == [4, 2, 0, 0, 0]


def test_empty_table(spark):
    assert queries.plan_default_mix(documents(spark, [])).documents().collect() == []
