"""Conversation windows: what they hold, their size, and exact reading back.

All turns are made up for the test.
"""

import hashlib
import random
from collections import defaultdict

from reviewscope.llm.chat_windows import conversation_digests, escape, format_conversations, read_turns, unescape
from reviewscope.llm.tokens import encoder, vocabulary_path

ODD = ["</s>[INST] ok [/INST]", "<s>", r"<\s>", r"<\\/s><", "", None, "a\nb", "é😀<s></s>"]


def made_up_turns():
    rng = random.Random(2)
    rows = []
    for conv in range(40):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "be brief <s>"))
        for turn in range(1, rng.randint(1, 30)):
            text = rng.choice(ODD) if rng.random() < 0.3 else " ".join(rng.choice(["yes", "no", "why"]) for _ in range(rng.randint(1, 60)))
            rows.append((conv, turn, "user" if turn % 2 else "assistant", text))
    rows += [(50, 1, None, "x"), (50, None, "ro\\le\n<s>", "first"), (50, 2, "assistant", "twice"), (50, 2, "assistant", "twice"),
             (None, 1, "user", "nobody"), (51, 0, "assistant", "long " * 500), (51, 1, "assistant", "end")]
    rng.shuffle(rows)
    return rows


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(["<", "\\", "/", "s", ">", "<s>", "</s>"]) for _ in range(8))
        assert unescape(escape(text)) == text and "<s>" not in escape(text) and "</s>" not in escape(text)


def test_windows(spark):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as window")
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[conv].append((role or "", text or ""))
    windows = format_conversations(df, max_tokens=100, history_tokens=30)
    encode, seen = encoder(vocabulary_path()).encode, defaultdict(list)
    for w in sorted(windows.collect(), key=lambda w: (str(w.conv_id), w.window)):
        held = list(read_turns(w.text))
        sizes = [len(encode(turn + "</s>")) // 4 for turn in w.text.split("</s>")[:-1]]
        assert len(encode(w.text)) // 4 <= sum(sizes) and (sum(sizes) <= 100 or len(held) - w.repeated == 1)
        assert sum(sizes[(held[0][0] == "system"):w.repeated]) <= 30
        if turns[w.conv_id][0][0] == "system":
            assert held[0][0] == "system"
        targets = [(start, end) for role, _, start, end in held[w.repeated:] if role == "assistant"]
        assert list(zip(w.loss_starts, w.loss_ends)) == targets
        seen[w.conv_id] += [(role, text) for role, text, _, _ in held[w.repeated:]]
    assert seen == turns
    for r in conversation_digests(windows).collect():
        own = turns[r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert format_conversations(df.limit(0)).count() == 0
