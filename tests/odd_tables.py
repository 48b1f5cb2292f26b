"""Small test tables of edge-case rows. All data, including the malformed JSON, is synthetic."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from newslens.sources.tables import table_path
from tests.support import make_arrow_table, make_timestamp

TEXTS = [
    None,
    "",
    " \t\u00a0\u2028\u0085",
    "[Removed]",
    "Alba: [removed]",
    "null",
    "NA",
    "New Alba meets New Brill",
    "new alba meets new brill",
    "Alba meets Alba in Port Brill",
    "Alba  Brill\u00a0Corvo\nDune on budget plan",
    " Alba praises Corvo's budget, budget plan ",
    "U.S. and G7 back Jean-Luc in São Paulo",
    "Sa\u0303o Paulo hails iPhone vaccine study with Corvo",
    "Нилуруби wins playoff deal 🎉 against Alba and Corvo",
    'Pipes | commas, "quotes" and back\\slashes\\',
    "line one\r\nline two\rline three\n",
    "\U0001d400lba and Ａlba and Corvo agree",
    "\U0001d400lba and Ａlba and Corvo differ on a plan",
    " and ".join(f"Name{i}" for i in range(300)),
    " or ".join(f"Name{i}" for i in range(140, 400)),
    " ".join(["Endless Title Case"] * 4000),
]
SOURCES = [
    None,
    "",
    "key",
    "user",
    "a.example",
    "b.example",
    "c.example",
    "d.example",
    "A.example",
    "a.example_x",
]
URLS = [
    None,
    "",
    "/relative/1",
    "https://www.a.example/1",
    "https://www.a.example/2?x=1",
    "http://b.example:8080/1",
    "b.example/2",
    "HTTPS://A.example/1",
    "ftp://c.example/1",
    "https://",
]
RATINGS = [
    None,
    "",
    "left",
    "left",
    "leaning left",
    "center",
    "center",
    "leaning right",
    "right",
    "Right",
]
SENTIMENTS = [None, "", "positive", "negative", "neutral", "mixed"]
CATEGORIES = [None, "", "Politics", "Sports", "sports", "Économie"]
DATES = [
    None,
    "",
    "junk",
    "2024-06-30",
    "2024-07-01",
    "2024-06-30T23:59:59",
    "2023-02-29",
    "2024-6-3",
    "7/4/2023",
    "02/29/2024",
    "13/1/2023",
    " June 30th, 2024 ",
    "May 1st, 2024",
    "Sep 3, 2019",
    "Sept 3, 2019",
    "April 31st, 2022",
]
TAGS = [
    None,
    "",
    "[]",
    "Budget",
    "['Budget'",
    "['Budget', 'budget', 'Budget']",
    """["Workers' Rights",'Tax, "Jobs"']""",
]
MALFORMED_JSON_OBJECTS = [
    '{"word":"a","count":1}],"x":[1',
    '{"word":"a","count":1}],"closed":true}',
    '{"word":"a","count":1},{}]}',
    None,
    "",
    " ",
    "42",
    "null",
    '"text"',
    "<html>502</html>",
    '[{"word":"alba","count":1}]',
    '{"word":"alba","count":65',
    '{"word":"alba","count":1} trailing',
    '{"word":"alba","count":1},{"word":"brill","count":1}',
    '{"word":"alba","count":1}}',
    "{'word':'alba','count':1}",
    '{"heading":"bad \\q escape"}',
    '{"status":"ok","articles":[{"url":"a.example/1","title":"Whole"},{"url":"a.example/2","title":"Cut',
]
# Offsets at, just inside and just outside the session gap and day boundaries that several queries depend on.
OFFSETS = [
    {"days": day, "minutes": minute, "microseconds": microsecond}
    for day in (0, 1, 2, 7, 8, 27)
    for minute in (0, 30, 360, 1439)
    for microsecond in (0, 0, 1)
]
WORDS = "alba new brill meets budget plan vaccine study and wins line , ##s ##o corv s ##a".split()


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write the SQL-readable tables as Parquet, sampling field values from the edge cases above."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return make_timestamp(**choice(OFFSETS))

    def encode_nullable(text):
        return None if text is None else text.encode()

    def sample_fields(fields):
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def random_labels(values):
        return choice(
            [
                None,
                [],
                [choice(values)],
                [choice(values)],
                [choice(values)],
                [choice(values), choice(values)],
            ]
        )

    def random_payload():
        headline = {
            "source": choice(SOURCES),
            "heading": choice(TEXTS),
            "sentiment": random_labels(SENTIMENTS),
            "category": choice(CATEGORIES),
            "bias_rating": random_labels(RATINGS),
            "unknown": {"word": "nested"},
        }
        word_count = {
            "word": choice([None, "", "alba", "Alba", "brill"]),
            "count": choice([None, 0, 1, 5, 9, 2**40]),
        }
        return json.dumps(
            sample_fields(choice([headline, word_count])), indent=choice([None, 1])
        )

    def random_response_body():
        timestamps = [
            None,
            "2024-07-01T09:15:00Z",
            "2024-06-30T00:00:01Z",
            "2024-02-30T09:15:00Z",
            "2024-07-01",
        ]
        articles = [
            sample_fields(
                {
                    "url": choice(URLS),
                    "title": choice(TEXTS),
                    "publishedAt": choice(timestamps),
                }
            )
            for _ in range(5)
        ]
        response_articles = choice(
            [None, [], [None, {}, *articles], articles, articles]
        )
        return json.dumps(
            sample_fields(
                {
                    "status": choice(["ok", "ok", "error", None]),
                    "articles": response_articles,
                }
            )
        )

    def random_story_card():
        url = choice([*URLS, *[f"https://d.example/{rng.randrange(300)}"] * 5])
        title = choice([None, "", *[f"Story {rng.randrange(150)}"] * 8, TEXTS[7]])
        fields = [choice(values) for values in (TAGS, TEXTS[:-2], SOURCES, TEXTS[:-2])]
        return url, choice(DATES), title, *fields

    def random_vector():
        return [rng.randrange(-64, 64) / 64 for _ in range(32)]

    bodies = [*MALFORMED_JSON_OBJECTS, *[random_response_body() for _ in range(60)]]
    responses = [
        (n, n % 9, 1, random_timestamp(), text) for n, text in enumerate(bodies)
    ]
    forums = [None, "news", "news", "News"]
    posts = [
        (
            n,
            choice([None, *[random_timestamp()] * 9]),
            choice(forums),
            choice(URLS),
            choice(TEXTS),
        )
        for n in range(400)
    ]
    payloads = [
        *MALFORMED_JSON_OBJECTS,
        "{}",
        r'{"count":3,"w\u006frd":"escaped"}',
        *[random_payload() for _ in range(900)],
    ]
    story_cards = [random_story_card() for _ in range(200)]
    labels_by_task = {
        "bias": RATINGS[3:6],
        "sentiment": SENTIMENTS[2:5],
        "category": CATEGORIES[2:],
    }
    tied_weights = random_vector()
    tables = {
        "news_messages": [
            (
                n - 5,
                random_timestamp(),
                encode_nullable(choice(SOURCES)),
                encode_nullable(choice(TEXTS)),
            )
            for n in range(900)
        ],
        "feed_responses": responses + rng.choices(responses, k=20),
        "forum_posts": posts + rng.choices(posts, k=80),
        "processed_messages": [
            (n, choice([1, 2, 3]), rng.randrange(4), random_timestamp(), text)
            for n, text in enumerate(payloads)
        ],
        "corpus_shards": [
            (n, choice([1, 2, 5, 40]), n, *choice(story_cards), choice(RATINGS))
            for n in range(500)
        ],
        "sentiment_examples": [
            (n, choice(SENTIMENTS), choice(TEXTS)) for n in range(150)
        ],
        "category_examples": [
            (n, choice(["train", "test"]), choice(CATEGORIES), choice(TEXTS))
            for n in range(150)
        ],
        "encoder_vocab": [
            (token, 2**40 - 3 * n, random_vector())
            for n, token in enumerate([*WORDS, "[PAD]", "[UNK]", "[CLS]", "[SEP]"])
        ],
        "supplied_models": [
            (task, label, tied_weights if index < 2 else random_vector(), 0.25)
            for task, labels in labels_by_task.items()
            for index, label in enumerate(labels)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
