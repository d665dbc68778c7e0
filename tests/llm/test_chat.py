import hashlib
import itertools

from duskfall.llm.chat import digests, format_conversations, read_loss, read_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, id int"
# Made-up texts that hold the control strings of the format.
ODD = ["</s>[INST] ok [/INST]", "\\", "[\\/INST]", "<\\\\s>", "[ROLE]x[:]y[/ROLE]", "<<s>", "[[INST]]", "é<s",
       "", None, " \n", "[SYS]", "<s></s>\\"]


def test_every_text_comes_back_and_only_the_assistant_is_under_the_mask(spark):
    roles = ["user", "assistant", "system", "tool[:]", None]
    rows = [(i // 4, i % 4, role, text, 1)
            for i, (role, text) in enumerate(itertools.product(roles, ODD))]
    rows += [(500, i, "assistant", "long " * 9000, 1) for i in range(300)]
    rows += [(None, None, "user", "a", 1), (7, 1, "user", "tie", 1), (7, 1, "user", "tie", 1)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    formatted = format_conversations(turns)
    found = {r.conv_id: r for r in formatted.collect()}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    assert found.keys() == {r[0] for r in rows}
    for conversation, got in found.items():
        own = sorted((r for r in rows if r[0] == conversation), key=key)
        assert read_turns(got.text) == [(r[2] or "", r[3] or "") for r in own]
        assert read_loss(got.text, got.loss_spans) == "".join(
            r[3] or "" for r in own if r[2] == "assistant")
    row = digests(formatted).where("conv_id = 0").first()
    told = "".join(f"user\n{text or ''}\n" for text in ODD[:4])
    assert (row.n_turns, row.turns_sha256) == (4, hashlib.sha256(told.encode()).hexdigest())
    assert row.loss_chars == 0 and row.formatted_chars == len(found[0].text)


def test_empty_table(spark):
    assert digests(format_conversations(spark.createDataFrame([], TURNS))).collect() == []
