"""Training windows of chats: what they hold, how they are cut, and odd rows. All chats are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tickstream.llm.chat_format import format_chats, read_back, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, window int, tokens string"
TRICKY = [r"\### Assistant: </turn> ok", r"<turn user>", r"<\turn", r"<\\/turn>\n</turn>", "\n</turn>\n<turn assistant>\n", "<", "\\"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, rows):
    return spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)


def chats():
    draw, rows = random.Random(6), []
    for c in [*range(40), None]:
        for turn in range(draw.choice([1, 3, 9, 40])):
            role = "system" if turn == 0 and draw.random() < 0.5 else draw.choice(["user", "assistant", "assistant", None, "a b>\n%é"])
            text = draw.choice([*TRICKY, None, "", "word " * draw.randint(1, 60)])
            rows.append((c, draw.choice([turn, turn, None, 2]), role, text))
    return rows + rows[:9]


def by_chat(rows):
    found = defaultdict(list)
    for c, turn, role, text in rows:
        found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(role, text) for *_, role, text in sorted(own)] for c, own in found.items()}


def test_windows_hold_every_turn_and_target_once(spark, tokenizer_file):
    rows = chats()
    budget, history = 120, 40
    library = Tokenizer.from_file(tokenizer_file)
    windows = defaultdict(list)
    for w in format_chats(table(spark, rows), tokenizer_file, budget, history).collect():
        windows[w.conv_id].append(w)
    assert windows.keys() == by_chat(rows).keys()
    for c, turns in by_chat(rows).items():
        new, targets = [], []
        own = sorted(windows[c], key=lambda w: w.window)
        assert [w.window for w in own] == list(range(len(own)))
        for w in own:
            held = read_turns(w.text)
            assert len(held) == w.n_turns > w.n_repeated
            assert w.n_tokens == len(library.encode(w.text, add_special_tokens=False).ids)
            repeated, has_system = held[: w.n_repeated], turns[0][0] == "system"
            if w.window:
                if has_system:
                    assert repeated.pop(0) == turns[0]
                assert repeated == new[len(new) - len(repeated) :]
            # Only a single new turn may break the budget, and then without history.
            assert w.n_tokens <= budget or w.n_turns == 1 + (w.window > 0 and has_system)
            new += held[w.n_repeated :]
            targets += [unescape(w.text[s.start : s.end]) for s in w.loss]
        assert new == turns
        assert targets == [text for role, text in turns if role == "assistant"]


def test_digests_are_read_from_the_windows(spark, tokenizer_file):
    rows = chats()
    found = {r.conv_id: r for r in read_back(format_chats(table(spark, rows), tokenizer_file, 120, 40)).collect()}
    assert found.keys() == by_chat(rows).keys()
    for c, turns in by_chat(rows).items():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, targets)]
        assert [found[c].turns_sha256, found[c].loss_sha256] == digests
        assert (found[c].n_turns, found[c].loss_chars) == (len(turns), len(targets))


def test_empty_table(spark, tokenizer_file):
    assert read_back(format_chats(table(spark, []), tokenizer_file)).isEmpty()
