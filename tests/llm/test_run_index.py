import random

from reviewscope.llm.run_index import matching_lengths


def brute_force(strings):
    out = []
    suffixes = [(k, i) for k, s in enumerate(strings) for i in range(len(s))]
    for k, s in enumerate(strings):
        for i in range(len(s)):
            best = 0
            for q, j in suffixes:
                if (q, j) != (k, i):
                    length = 0
                    while i + length < len(s) and j + length < len(strings[q]) and s[i + length] == strings[q][j + length]:
                        length += 1
                    best = max(best, length)
            out.append(best)
        out.append(0)
    return out


def test_matching_lengths_equal_brute_force():
    rng = random.Random(5)
    for letters in (b"ab", b"abcdefgh\x00"):
        for _ in range(15):
            base = bytes(rng.choice(letters) for _ in range(30))
            strings = [base[rng.randint(0, 9):] + bytes(rng.choice(letters) for _ in range(rng.randint(0, 12))) for _ in range(5)]
            assert matching_lengths(strings).tolist() == brute_force(strings)
    assert matching_lengths([b"a" * 40]).tolist() == brute_force([b"a" * 40])
