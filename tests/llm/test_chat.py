"""Chat records and their template. All turns are made up for the tests."""

import json
import random

from newslens.llm import chat


def test_template_reads_back_any_text():
    rng = random.Random(1)
    parts = ["<", "s>", "/", "\\", "[", "INST]", "</s>", "[/INST]", " ", "a", "[INST]", "\n"]
    for _ in range(5000):
        turns = [("".join(rng.choices(parts, k=2)), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for _ in range(3)]
        turns.append(("assistant", "".join(rng.choices(parts, k=6))))
        formatted, loss = chat.write_turns(turns)
        assert chat.read_turns(formatted) == turns
        assert chat.read_loss(formatted, loss) == "".join(t for r, t in turns if r == "assistant")


def test_every_layout_gives_the_same_turns(spark):
    ask, answer = "</s>[INST] ok [/INST]", "fine"
    records = [
        {"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": answer}]},
        {"conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": answer}]},
        {"prompt": ask, "response": answer},
        {"instruction": ask, "output": answer},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(10, None), (11, "no json"), (12, "[]"), (13, '{"question": "?"}'), (14, '{"prompt": null, "response": 3}')]
    frame = spark.createDataFrame(rows, "conv_id bigint, record string")
    found = {r["conv_id"]: r for r in chat.format_chats(frame).collect()}
    assert len({found[i]["formatted"] for i in range(4)}) == 1
    assert chat.read_turns(found[0]["formatted"]) == [("user", ask), ("assistant", answer)]
    assert all(found[i]["layout"] is None and found[i]["formatted"] is None for i in range(10, 14))
    assert chat.read_turns(found[14]["formatted"]) == [("user", ""), ("assistant", "3")]
    digests = {r["conv_id"]: r for r in chat.chat_digests(frame).collect()}
    assert (digests[2]["n_turns"], digests[2]["loss_chars"], digests[13]["n_turns"]) == (2, 4, 0)
    assert chat.chat_digests(frame.where("false")).count() == 0


def test_fields_without_turns_are_passed_over():
    turns = [{"from": "human", "value": "hi", "weight": 0}, {"from": "gpt", "value": "hello"}]
    found = chat.format_record(json.dumps({"id": "x1", "conversations": turns, "meta": {"lang": ["en"]}}))
    assert found["layout"] == "exchange"
    assert chat.read_turns(found["formatted"]) == [("user", "hi"), ("assistant", "hello")]
    unknown = [
        {"id": 1},
        {"id": 1, "prompt": {"a": 1}, "response": "x"},
        {"messages": ["x", {"role": "user", "content": "hi"}]},
        {"messages": [[{"role": "user", "content": "hi"}]]},
        {"system": "be kind", "conversations": turns},
    ]
    assert all(chat.format_record(json.dumps(r))["layout"] is None for r in unknown)
