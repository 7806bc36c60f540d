"""Jobs over the collected archive against plain Python. Posts and times are made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import Counter

from ballotsense.operators import clusters


def root_of(links, i):
    """(root, depth, collected) of post ``i``, following ``links`` one by one."""
    depth, seen = 0, {i}
    while links.get(i) is not None:
        i, depth = links[i], depth + 1
        if i in seen:
            return None, None, False
        seen.add(i)
    return i, depth, i in links


def plain_sessions(lines):
    """lines: (received_at, line_id, kind, post_id), each once."""
    found = []
    for at, _, kind, post in sorted(lines, key=lambda x: x[:2]):
        if not found or (at - found[-1][1]).total_seconds() > 300:
            found.append([at, at, 0, set(), 0, found[-1][1] if found else None])
        s = found[-1]
        s[1], s[2], s[4] = at, s[2] + 1, s[4] + (kind == "limit")
        if post is not None:
            s[3].add(post)
    return [(a, b, n, len(p), limits, since) for a, b, n, p, limits, since in found]


def plain_catch_up(posts, users):
    """posts: (id, author_id, text); users: (user_id, screen_name)."""
    found = []
    for user, name in users:
        own = sorted(i for i, author, _ in posts if author == user)
        theirs = [i for i, author, text in posts if author != user and name is not None
                  and name.lower() in {m.lower() for m in re.findall(r"@([A-Za-z0-9_]+)", text or "")}]
        for since, upto in zip([None, *own], own):
            if n := sum((since is None or since < i) and i <= upto for i in theirs):
                found.append((user, since, upto, n))
    return sorted(found, key=repr)


def test_topics_lie_nearest_to_their_own_centre(spark):
    draw = random.Random(4)
    subjects = [[f"s{t}w{i}" for i in range(12)] for t in range(6)]
    posts = [(i, " ".join(draw.sample(subjects[i % 6], 6))) for i in range(240)] + [(900, None), (901, "unheard of"), (902, "")]
    posts += [(1000 + i, posts[i][1]) for i in range(30)]
    rows = clusters.topic_clusters(spark.createDataFrame(posts, "id long, text string"), k=6).collect()
    found = {r.id: (r.cluster, r.distance) for r in rows}
    assert len(rows) == len(posts) and found[900] == found[901] == (None, None)
    assert all(found[1000 + i] == found[i] for i in range(30))
    assert {c for c, _ in found.values()} >= set(range(6))

    texts = {i: Counter(t.split()) for i, t in posts if found[i][0] is not None and i != 902}
    held = Counter(w for c in texts.values() for w in c)
    vectors = {}
    for i, c in texts.items():
        v = {w: n * math.log((len(posts) - 1 + 1) / (held[w] + 1)) for w, n in c.items()}
        size = math.sqrt(sum(x * x for x in v.values()))
        vectors[i] = {w: x / size for w, x in v.items()}
    centres = {}
    for t in range(6):
        own = [v for i, v in vectors.items() if found[i][0] == t]
        centres[t] = {w: sum(v.get(w, 0) for v in own) / len(own) for w in held}
    far = lambda v, c: math.sqrt(sum((v.get(w, 0) - x) ** 2 for w, x in c.items()))
    for i, v in vectors.items():
        cluster, distance = found[i]
        assert abs(far(v, centres[cluster]) - distance) < 1e-6
        assert distance <= min(far(v, c) for c in centres.values()) + 1e-6
