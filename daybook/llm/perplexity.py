"""Score documents under a hierarchical Pitman-Yor model.

The model is as large as the corpus, so it is never broadcast. Bigrams are shuffled to the shard that holds
their table counts, each shard looks up the statistics of the words it needs, and only per-document partial
sums are shuffled back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.functions.sql import map_codes
from daybook.llm.bundles import (
    pack_bundles,
    bundle_schema,
    factorize_keys,
    find_key_indexes,
    assign_shards,
    sum_by_group,
    unpack_bundles,
)
from daybook.llm.corpus import store, select_texts
from daybook.llm.pitman_yor import (
    BOUNDARY_TOKEN,
    PitmanYorModel,
    extract_bigrams,
    total_text_bytes,
)
from daybook.llm.vectors import hash_pairs, find_run_starts, slice_text_batches
from daybook.operators.frames import project, summarize, union_all
from daybook.operators.joins import join_dimension

_METRIC_TYPES = {
    "copies": "long",
    "n_tokens": "long",
    "n_known": "long",
    "unigram_score": "double",
    "score": "double",
}


def score_documents(
    docs: DataFrame, model: PitmanYorModel, passes: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    Scores are log10 probabilities of the whole text, including its end-of-text token. ``score`` averages each
    token's predictive probability over the model's chains; ``unigram_score`` is a baseline with add-0.5
    smoothing. A null text is treated as empty and has one token. Each row is scored independently, regardless
    of text length or null or duplicate ids. Other columns are ignored, and empty input yields empty output.

    Shards are processed in ``passes`` passes. Each pass rereads the texts and needs ``1 / passes`` of the
    shuffle space.
    """
    keyed_df = project(select_texts(docs), "*", doc="xxhash64(doc_id, text)")
    replicas = max(
        1, round(total_text_bytes(docs) / (model.shards * model.shard_bytes))
    )
    shard_ranges = (
        range(model.shards * i // passes, model.shards * (i + 1) // passes)
        for i in range(passes)
    )
    partial_dfs = [
        store(_compute_partial_sums(keyed_df, model, shard_range, replicas))
        for shard_range in shard_ranges
        if shard_range
    ]
    totals_df = summarize(
        union_all(partial_dfs),
        ["doc"],
        **{name: f"sum({name})" for name in _METRIC_TYPES},
    )
    return project(
        join_dimension(keyed_df.drop("text"), totals_df, ["doc"], "inner"),
        "doc_id",
        n_tokens="n_tokens DIV copies",
        n_known="n_known DIV copies",
        unigram_score="unigram_score / copies",
        score="score / copies",
        perplexity="pow(10, -score / n_tokens)",
    )


def _compute_partial_sums(
    keyed_df: DataFrame, model: PitmanYorModel, shard_range: range, replicas: int
) -> DataFrame:
    """Sum each document's metrics over the bigrams whose shard is in ``shard_range``.

    Each shard's lookups are salted by document across ``replicas`` tasks, or more if the shard is skewed.
    """
    num_shards = model.shards
    model_params = replace(model, dishes=None, words=None)
    hot_replicas = {
        shard: replicas * (1 + excess) for shard, excess in model.hot_shards.items()
    }

    def build_bigram_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_counts, context, token = extract_bigrams(batch["text"])
            shard = assign_shards(hash_pairs(context, token), num_shards)
            in_range = np.flatnonzero(
                (shard >= shard_range.start) & (shard < shard_range.stop)
            )
            doc = np.repeat(batch["doc"].to_numpy(), token_counts)[in_range]
            shard = shard[in_range]
            num_salts = np.array([*hot_replicas.values(), replicas])[
                find_key_indexes(np.array(list(hot_replicas), np.int64), shard)
            ]
            requests = pack_bundles(
                shard + num_shards * (doc % num_salts),
                doc=doc,
                before=context[in_range],
                token=token[in_range],
            )
            yield from requests.to_batches()

    def build_word_requests(key: tuple, bundles: pa.Table) -> pa.Table:
        bigrams = unpack_bundles(bundles.drop_columns("doc"))
        terms = pc.unique(pa.chunked_array([bigrams.before, bigrams.token])).to_numpy()
        return pack_bundles(
            assign_shards(terms, num_shards),
            asker=np.full(len(terms), key[0].as_py()),
            wanted=terms,
        )

    def look_up_word_stats(
        request_bundles: pa.Table, word_bundles: pa.Table
    ) -> pa.Table:
        requests = unpack_bundles(request_bundles)
        words = unpack_bundles(word_bundles)
        rows = find_key_indexes(words.term, requests.wanted)
        is_known = rows < len(words.term)
        for name in ("opened", "served", "root_tables"):
            setattr(
                words,
                name,
                getattr(words, name).reshape(-1, len(model_params.root_tables)),
            )
        return pack_bundles(
            requests.asker[is_known],
            **{
                name: values.take(rows[is_known], axis=0)
                for name, values in vars(words).items()
            },
        )

    def sum_by_document(bundles: pa.Table) -> pa.Table:
        partials = unpack_bundles(bundles)
        doc_keys, groups = factorize_keys(partials.doc)
        return pa.table(
            {"doc": doc_keys}
            | {
                name: sum_by_group(groups, getattr(partials, name), len(doc_keys))
                for name in _METRIC_TYPES
            }
        )

    grouped_requests = (
        keyed_df.select("doc", "text")
        .mapInArrow(build_bigram_requests, bundle_schema("doc before token"))
        .groupBy("shard")
    )
    word_requests_df = grouped_requests.applyInArrow(
        build_word_requests, bundle_schema("asker wanted")
    )
    word_stats_df = (
        word_requests_df.groupBy("shard")
        .cogroup(model.words.groupBy("shard"))
        .applyInArrow(look_up_word_stats, model.words.schema)
    )

    replicas_sql = (
        f"coalesce({map_codes('shard', hot_replicas)}, {replicas})"
        if hot_replicas
        else str(replicas)
    )
    bigram_stats_df = project(
        model.dishes.filter(
            f"shard >= {shard_range.start} AND shard < {shard_range.stop}"
        ),
        "* EXCEPT (shard)",
        shard=f"explode(sequence(shard, {num_shards}L * {replicas_sql} - 1, {num_shards}L))",
    )
    scored_df = grouped_requests.cogroup(
        union_all([bigram_stats_df, word_stats_df]).groupBy("shard")
    ).applyInArrow(
        lambda requests, stats: _score_shard(
            unpack_bundles(requests), unpack_bundles(stats), model_params
        ),
        bundle_schema(" ".join(["doc", *_METRIC_TYPES])),
    )
    schema = ", ".join(
        [
            "doc bigint",
            *(f"{name} {sql_type}" for name, sql_type in _METRIC_TYPES.items()),
        ]
    )
    return scored_df.groupBy("shard").applyInArrow(sum_by_document, schema)


def _score_shard(
    requests: SimpleNamespace, stats: SimpleNamespace, model: PitmanYorModel
) -> pa.Table:
    """Score one shard's bigrams and return bundles of per-document sums.

    A sentinel row of zeros is appended to the statistics for out-of-vocabulary words.
    """
    discount = model.discount
    strength = model.strength
    chains = len(model.root_tables)
    context_tables, root_customers, root_tables = (
        np.append(values, [0] * chains).reshape(-1, chains)
        for values in (stats.opened, stats.served, stats.root_tables)
    )
    frequency = np.append(stats.tokens, 0)
    base_weight = (strength + discount * model.root_tables) / (model.vocabulary + 1)
    parent_prob = (root_customers - discount * root_tables + base_weight) / (
        strength + model.root_customers
    )
    backoff_weight = (strength + discount * context_tables) / chains
    discounted_repeats = stats.count - discount * stats.tables.reshape(-1, chains).mean(
        axis=1
    )
    discounted_counts = np.concatenate(
        [discounted_repeats, np.full(len(stats.lone), 1 - discount), [0]]
    )

    context_idx, token_idx = find_key_indexes(
        stats.term, np.concatenate([requests.before, requests.token])
    ).reshape(2, -1)
    bigram_idx = find_key_indexes(
        np.concatenate([stats.dish, stats.lone]),
        hash_pairs(requests.before, requests.token),
    )
    backoff_mass = np.einsum(
        "ij,ij->i",
        backoff_weight.take(context_idx, axis=0),
        parent_prob.take(token_idx, axis=0),
    )
    token_metrics = {
        "copies": requests.token == BOUNDARY_TOKEN,
        "n_tokens": np.ones(len(token_idx), bool),
        "n_known": token_idx < len(stats.term),
        "unigram_score": np.log10(
            (frequency + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
        )[token_idx],
        "score": np.log10(
            (discounted_counts[bigram_idx] + backoff_mass)
            / (strength + frequency)[context_idx]
        ),
    }
    doc_starts = find_run_starts(requests.doc)
    doc_sums = {
        name: np.add.reduceat(values, doc_starts)
        for name, values in token_metrics.items()
    }
    return pack_bundles(
        assign_shards(requests.doc[doc_starts], model.shards),
        doc=requests.doc[doc_starts],
        **doc_sums,
    )
