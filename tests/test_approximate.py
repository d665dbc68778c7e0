"""The approximate queries against exact answers computed by DuckDB."""

import math

from duskfall import queries as q
from tests.oracle import duck


def test_token_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = duck(folder).sql("""
        SELECT p.model_name, list(a.prompt_tokens ORDER BY a.prompt_tokens)
        FROM game_actions a JOIN game_players p
          ON a.episode_id = p.episode_id AND a.actor_id = p.player_id
        WHERE a.prompt_tokens IS NOT NULL GROUP BY p.model_name""").fetchall()
    values = {m: v for m, v in rows}
    got = {r["model_name"]: r for r in q.token_usage_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for model, sorted_tokens in values.items():
        n = len(sorted_tokens)
        assert got[model]["n"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[model][col]
            assert value in sorted_tokens
            target = math.ceil(qv * n)
            # ranks (1-based) this value occupies in the sorted list
            first = sorted_tokens.index(value) + 1
            last = n - sorted_tokens[::-1].index(value)
            distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert distance <= 0.01 * n + 1e-9, (model, col, value, target)
