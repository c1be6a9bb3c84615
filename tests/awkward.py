"""Small input tables that cover edge cases.

All people, pages and records are synthetic test data, and the malformed ones are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta

NOT_FOUND = "<p>Sorry, the recipient you&#39;re looking for can&apos;t be found.</p>"
QUESTION_VARIANTS = [
    "What did you buy?",
    "what did you BUY",
    "What did you buy today?",
    "So what did you buy today?",
    'Tab\tand "quote"\r\nand\rline\n',
    " ",
    "",
    "null",
]
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "null",
    "the",
    "The the, the. THE a,the ,",
    "goat shed the​goat\u0085tin　roof\x1cpanel",
    '"quoted" back\\slash \\" "',
    "2,000 7up 1990s ٣ 'goats' goat's goats's'' '' 's s ss glass glas",
    "İstanbul ΟΔΟΣ Straße café café 🐐 ￮ 山羊",
    "walkING walking Tallest tallest hoped HOPED don't DON'T",
    "very very very very!!! very?very",
    "tin roof " * 3_000,
]
PHRASES = [
    "we bought a goat",
    "two Goats",
    "school fees",
    "the school fee.",
    "a tin roof",
    "life is better,",
    "Nairo is bigger!",
    "money for seeds",
]


def utc_datetime(month: int, day: int, hour: int = 0, year: int = 2024) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def section(
    name, time="2 months ago", amount="1,050 VLM ($10.50)", prompts=None, answers=None
):
    """Build the HTML for one survey section. Pass None to omit the time or amount."""
    texts_by_class = {
        "phase-time": [time],
        "transfer-amount-content": [amount],
        "survey-prompt": QUESTION_VARIANTS[:2] if prompts is None else prompts,
        "survey-answer": ["a goat", "a goat"] if answers is None else answers,
    }
    divs = (
        f'<div class="{c}">{t}</div>'
        for c, texts in texts_by_class.items()
        for t in texts
        if t is not None
    )
    return f'<div id="{name}">{"".join(divs)}</div>'


def page(
    *body, name="Amara", age="34", country="Velmora", job="Tailor", project="Lump Sum"
):
    """Build the HTML for a profile page. Pass None to omit a profile field."""
    fields = {"age": age, "country": country, "occupation": job, "project": project}
    card = (
        "" if name is None else f'<div class="card-name card-name-profile">{name}</div>'
    )
    for field, value in fields.items():
        if value is not None:
            card += f'<div class="fact fact-{field}"><div class="fact-content">{value}</div></div>'
    return f"<html><body>{card}{''.join(body)}</body></html>"


ENROLLMENT_SECTION = section("enrollment", "3 years ago", None)
FIRST = section("payment_1")
SECOND = section("payment_2", "3 days ago", "$20")
COMPLETED_BANNER = '<div class="banner no-updates-message"></div>'
RELATIVE_TIMES = [
    "a year ago",
    "an hour ago",
    "10 months ago",
    "1 year, 2 months ago",
    "14 weeks ago",
    "999 minutes ago",
    "1000 days ago",
    "1234 days ago",
    "0 days ago",
    "Yesterday",
    "A month ago",
    "about a week",
    "just now",
    "",
]
AMOUNTS = [
    "$1,000",
    "$ 5 or $07",
    "no money",
    "",
    "9223372036854775807 ($9223372036854775808)",
    "1,,2, ($-3)",
    "٣ ($0)",
]
MALFORMED_HTML = """<!DOCTYPE html><SCRIPT>x = '<div class="card-name card-name-profile">no</div>'</SCRIPT>
<style>.no-updates-message > p {}</style></div><!-- <div id="payment_7"> -->
<div class="card-name">decoy</div><div class="card-name-profile card-name">decoy</div>
<DIV title="a > b" CLASS='card-name card-name-profile'>&nbsp;Zo&euml; <b>N&#x27;</b>Dour </DIV>
<div class="fact fact-age"></div><div class="fact fact-age"><div class="fact-content">9</div></div>
<div class="fact fact-country"><p><div><div class="x fact-content"></div></div></div>
<div class="fact fact-project" class="other"><div class=fact-content>Flood &amp; Fire</div ></div>
<divider class="no-updates-message"></divider><div data-id="payment_1"></div>
<div id="enrollment2"></div><div id="tab-payment_10-and-enrollment">
<div class="phase-time">2 days ago</div><span class="survey-answer">decoy</span>
<div class="survey-prompt survey-answer">1 < 2 &lt;div&gt; &am<i></i>p; <script>no</script>ok</div>
<div class="survey-prompt">Q<!-- no --></div><div class="survey-answer-note">decoy</div>
<div class="survey-answer">outer <div class="survey-answer">inner</div> rest</div>
<div id="payment_1"><div class="phase-time">1 day ago</div><div class="survey-prompt">Last?</div>
<div class="survey-answer">never closed\r\n"""


def raw_pages() -> list[dict]:
    march_pages = {
        0: page(SECOND, FIRST, ENROLLMENT_SECTION),
        1: page(FIRST, ENROLLMENT_SECTION),
        2: page(FIRST, ENROLLMENT_SECTION, COMPLETED_BANNER),
        3: None,
        4: "",
        5: NOT_FOUND,
        6: page(FIRST, NOT_FOUND),
        7: page(FIRST, name=None),
        8: page(FIRST, project=None),
        9: page(FIRST, ENROLLMENT_SECTION, name="", age=None, job=None, project=""),
        10: page(FIRST, ENROLLMENT_SECTION, country=None),
        11: page(FIRST, ENROLLMENT_SECTION, COMPLETED_BANNER, age="about 40"),
        12: page(FIRST, ENROLLMENT_SECTION, age="1" * 19),
        13: page(
            section("payment_10", "20 days ago"), FIRST, ENROLLMENT_SECTION, name="Bako"
        ),
        14: page(
            section("payment_123"), section("payment_01"), FIRST, ENROLLMENT_SECTION
        ),
        15: page(
            section("payment_0"), ENROLLMENT_SECTION, '<a href="#payment_5">5</a>'
        ),
        16: page(
            *(section(f"payment_{n}", time) for n, time in enumerate(RELATIVE_TIMES, 1))
        ),
        17: page(
            *(section(f"payment_{n}", amount=a) for n, a in enumerate(AMOUNTS, 1)),
            ENROLLMENT_SECTION,
        ),
        18: page(
            section("payment_1", answers=["x", "", "z"]),
            section("enrollment", answers=[""]),
        ),
        19: page(section("payment_1", prompts=[]), section("enrollment", answers=[])),
        20: MALFORMED_HTML,
        21: page(section("payment_1", None), name="Chidi"),
        22: page(
            FIRST,
            section("enrollment", "1234 days ago"),
            section("payment_2", "3 weeks"),
        ),
        23: page(
            section("enrollment", answers=EDGE_CASE_TEXTS, prompts=EDGE_CASE_TEXTS),
            name="Zoë",
        ),
        40: page(name="Alone"),
        45: page(name="Shared"),
        999: page(FIRST, ENROLLMENT_SECTION),
        -7: page(FIRST, ENROLLMENT_SECTION),
    }
    history = [
        (
            0,
            utc_datetime(12, 31, 23, 2023),
            page(ENROLLMENT_SECTION, age="33", job=None),
        ),
        (0, utc_datetime(1, 1), page(FIRST, section("enrollment", "an hour ago"))),
        (0, utc_datetime(2, 28), NOT_FOUND),
        (
            0,
            utc_datetime(2, 29),
            page(
                section("payment_1", answers=["edited"]),
                ENROLLMENT_SECTION,
                COMPLETED_BANNER,
            ),
        ),
        (2, utc_datetime(1, 31), page(ENROLLMENT_SECTION, COMPLETED_BANNER)),
        (3, utc_datetime(3, 30), page(FIRST, ENROLLMENT_SECTION)),
        (5, utc_datetime(2, 29, 23), page(FIRST)),
        (
            11,
            utc_datetime(1, 31),
            page(ENROLLMENT_SECTION, COMPLETED_BANNER, age="old"),
        ),
        (24, utc_datetime(4, 1), None),
    ]
    fetches = [
        (rid, utc_datetime(3, 31, rid % 3), html) for rid, html in march_pages.items()
    ] + history
    rows = [
        {"rid": rid, "fetched_at": fetched_at, "html": html}
        for rid, fetched_at, html in fetches
    ]
    return rows + rows[::4]


def crawl_ranges() -> list[dict]:
    ranges = [
        (0, 30, 1, 4),
        (10, 26, 2, 100),
        (40, 50, 5, 1),
        (0, 46, 45, 2),
        (-7, -6, 10, 5),
        (60, 60, 1, 1),
        (80, 70, 1, 5),
        (80, 70, -1, 5),
        (90, 95, 0, 5),
        (100, 104, 2, 0),
    ]
    columns = ("range_id", "start_rid", "final_rid", "step", "batch_size")
    return [dict(zip(columns, (n, *row), strict=True)) for n, row in enumerate(ranges)]


def make_recipient_snapshot(recipient_id, name="Amara", **overrides) -> dict:
    return {
        "recipient_id": recipient_id,
        "name": name,
        "age": 34,
        "country": "Velmora",
        "occupation": None,
        "completed": False,
        "campaign": "Lump Sum",
        "last_updated": utc_datetime(1, 15),
    } | overrides


def recipients() -> list[dict]:
    return [
        make_recipient_snapshot(0),
        make_recipient_snapshot(0),
        make_recipient_snapshot(1, "Bako", age=None),
        make_recipient_snapshot(1, "Bako", age=-3),
        make_recipient_snapshot(1, "Bako", age=-3, occupation=""),
        make_recipient_snapshot(
            2, "Zoë", completed=True, last_updated=utc_datetime(1, 1)
        ),
        make_recipient_snapshot(2, "Zoë", age=None, campaign='Flood\t"Relief"'),
        make_recipient_snapshot(26, "Chidi", completed=True, campaign=""),
        make_recipient_snapshot(50, "￮"),
        make_recipient_snapshot(50, "🐐", age=1978),
        make_recipient_snapshot(51, "amara"),
        make_recipient_snapshot(52, "Nobody"),
        make_recipient_snapshot(53, "Both", campaign="null"),
        make_recipient_snapshot(
            13, "Future", last_updated=utc_datetime(1, 1, year=2030)
        ),
    ]


def answer(recipient_id, response="a goat", **overrides) -> dict:
    return {
        "response_id": f"{recipient_id}-{response[:12]}",
        "recipient_id": recipient_id,
        "year": 2023,
        "payment": 1,
        "usdollar": 10,
        "localfx": 1050,
        "question": QUESTION_VARIANTS[0],
        "response": response,
    } | overrides


def responses() -> list[dict]:
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(rng.choices(PHRASES, k=4)) for _ in range(150)
    ]
    random_rows = [
        answer(
            rng.choice([2, 26, 50, 51, 52, 53, 53, 53, 777]),
            text,
            year=rng.choice([2019, 2021, 2022]),
            payment=rng.choice([-1, 0, 1, 1, 3, 99, 100]),
            usdollar=rng.choice([None, -150, 0, 10, 10, 11, 25, 999, 1000]),
            localfx=rng.choice([None, 5]),
            question=rng.choice(QUESTION_VARIANTS),
        )
        for text in texts
    ]
    reconciliation_rows = [
        answer(0),
        answer(0, question=QUESTION_VARIANTS[1]),
        answer(0, payment=7),
        answer(1, "another goat"),
        answer(1, payment=0, localfx=None),
    ]
    dashboard_rows = [
        answer(53, text, payment=50 + n) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return random_rows + random_rows[::9] + reconciliation_rows + dashboard_rows


def load_payloads() -> list[dict]:
    def recipient_json(**overrides):
        return json.dumps(
            make_recipient_snapshot(60)
            | {"last_updated": "2024-03-01T10:20:30.000400Z"}
            | overrides
        )

    def response_json(**overrides):
        return json.dumps(answer(53) | overrides)

    valid_recipients = [
        recipient_json(age="034", extra={"name": 1}),
        recipient_json(recipient_id="-9223372036854775808", name=""),
        recipient_json(recipient_id=0, age=None),
        recipient_json(recipient_id=1, last_updated="0001-01-01T00:00:00.000000Z"),
        " \n"
        + recipient_json(
            recipient_id=51, name="amara", last_updated="2024-01-15T00:00:00.000000Z"
        ),
        recipient_json(age="old")[:-1] + ', "age": 5}',
    ]
    invalid_recipients = [
        *(
            recipient_json(age=age)
            for age in ("", "about 40", 35.0, True, " 3", "+3", "3\n", "٣", [3])
        ),
        *(recipient_json(completed=value) for value in ("true", 1, None)),
        recipient_json(name=5, country=None),
        recipient_json(name={"first": "A"}),
        recipient_json(last_updated="2023-02-29T00:00:00.000000Z"),
        recipient_json(last_updated="2024-03-01T24:00:00.000000Z"),
        recipient_json(last_updated="2024-03-01T10:20:30Z"),
        recipient_json(last_updated=1709288430),
        recipient_json().replace('"name"', '"Name"'),
    ]
    valid_responses = [
        response_json(),
        response_json(),
        response_json(payment=8, usdollar=None, response=""),
        response_json(
            payment="8", usdollar="0000000000000000000000012", response='a\\ "🐐"\n'
        ),
    ]
    invalid_responses = [
        *(
            response_json(usdollar=value)
            for value in ("1,050", "12.50", 2**63, str(2**63), 1e30, 10**50)
        ),
        *(None, "", "null", "[]", "7", '"text"', "{}", f"[{response_json()}]"),
        *(
            response_json() + suffix
            for suffix in (" x", "]", "}", ",", ',"a"]', response_json())
        ),
        response_json()[:-1],
        response_json().replace('"', "'"),
        response_json(localfx=float("nan")),
    ]
    batches = [
        [
            ("responses", valid_responses),
            ("recipients", valid_recipients),
            ("Responses", [response_json()]),
        ],
        [
            ("responses", valid_responses[2:]),
            ("recipients", invalid_recipients + valid_recipients[:1]),
        ],
        [
            ("responses", invalid_responses + [response_json(payment=9)]),
            ("recipients", valid_recipients[:1]),
        ],
        [("recipients", valid_recipients[:2])],
        [("gender", [None])],
    ]
    rows = [
        {
            "batch_id": batch_id,
            "target": target,
            "queued_at": utc_datetime(3, 1),
            "body": body,
        }
        for batch_id, batch in enumerate(batches)
        for target, bodies in batch
        for body in bodies
    ]
    rows = [row | {"payload_id": payload_id} for payload_id, row in enumerate(rows)]
    return rows + rows[::5]


def name_genders() -> list[dict]:
    rows = [
        ("Amara", "female", 0.9),
        ("Amara", "female", 0.9),
        ("Amara", None, 1.0),
        (" amara", "male", 0.6),
        ("Bako", "male", None),
        ("Both", "male", 0.5),
        ("Both", "female", 0.5),
        ("Chidi", "unknown", -1.0),
        ("Chidi", "male", None),
        ("Zoë", "female", 0.8),
        ("🐐", "", 0.1),
        ("Nobody", None, None),
        (None, "male", 0.7),
    ]
    return [{"name": n, "gender": g, "probability_calibrated": p} for n, g, p in rows]


def gender_replies() -> list[dict]:
    def make_entry(name, gender="female", **overrides):
        defaults = {"genderScale": -0.25, "score": 24, "probabilityCalibrated": 1e-7}
        return {"firstName": name, "likelyGender": gender} | defaults | overrides

    def make_body(*entries):
        return json.dumps({"personalNames": entries})

    bodies = [
        (
            2,
            make_body(
                make_entry("Amara"),
                None,
                5,
                [],
                {},
                make_entry("Both"),
                make_entry("Both", "male"),
            ),
        ),
        (
            1,
            make_body(
                make_entry("Amara", "male"),
                make_entry("Nobody"),
                make_entry("Stranger"),
                make_entry("Zoë"),
            ),
        ),
        (
            1,
            make_body(
                make_entry("Nobody", None),
                make_entry(7, True, score="3", genderScale=False),
            ),
        ),
        (
            3,
            make_body(
                make_entry("amara", "male", score=10**40),
                make_entry("🐐"),
                make_entry("Bako", "male"),
            ),
        ),
        (4, make_body(make_entry("Bako"))[:-1]),
        (4, make_body(make_entry("Bako")) + "junk"),
        *(
            (4, invalid_body)
            for invalid_body in (
                None,
                "",
                "<h1>502</h1>",
                "[]",
                '{"error": "no credits"}',
            )
        ),
        *(
            (4, json.dumps({"personalNames": value}))
            for value in (None, [], make_entry("Bako"), "[]")
        ),
    ]
    return [
        {"reply_id": n, "received_at": utc_datetime(3, d), "body": b}
        for n, (d, b) in enumerate(bodies)
    ]


def make_dashboard_request(request_id, kind="count", **overrides) -> dict:
    return {
        "request_id": request_id,
        "requested_at": utc_datetime(1, 31, 23),
        "kind": kind,
        "genders": [],
        "questions": [],
        "campaigns": [],
        "min_amount": 1,
        "max_amount": 999,
        "max_words": None,
        "max_font": None,
        "random_state": None,
    } | overrides


def dashboard_requests() -> list[dict]:
    request_overrides = [
        {},
        {"max_words": 200},
        {"max_words": 51, "max_font": 50},
        {"max_words": 5, "max_font": 150},
        {"max_font": 5150},
        {"max_words": 0},
        {"max_amount": 125},
        {"min_amount": 11, "max_amount": 25},
        {"min_amount": 2},
        {"min_amount": -200, "max_amount": 0},
        {"min_amount": 25, "max_amount": 10},
        {"genders": ["female", "male"]},
        {"genders": ["male", "female", "male"]},
        {"genders": [None]},
        {"genders": ["", None]},
        {"questions": QUESTION_VARIANTS[3:], "genders": ["male"]},
        {"campaigns": ["null", ""], "genders": ["male", None]},
        {"campaigns": ["null"], "questions": ["null", "never asked"]},
        {"campaigns": ["nowhere"]},
    ]
    kinds_and_offsets = [
        ("count", 0),
        ("cloud", 0),
        ("count", -1),
        ("cloud", 1),
        ("count", 1),
        ("export", 0),
    ]
    cases = [
        (kind, hours, overrides)
        for kind, hours in kinds_and_offsets
        for overrides in request_overrides
    ]
    return [
        make_dashboard_request(
            n,
            kind,
            requested_at=utc_datetime(1, 31, 23) + timedelta(hours=hours),
            **overrides,
        )
        for n, (kind, hours, overrides) in enumerate(cases)
    ]


def tagged_sentences() -> list[dict]:
    def parse_tokens(text):
        return [
            dict(zip(("word", "tag"), token.split("/"), strict=True))
            for token in text.split()
        ]

    malformed_tokens = [
        None,
        {"word": None, "tag": "NN"},
        {"word": "goat", "tag": None},
        *parse_tokens("/X"),
    ]
    sentences = [
        parse_tokens("We/PRP farm/VBP ./."),
        parse_tokens("a/DT farm/NN"),
        None,
        [],
        malformed_tokens,
        malformed_tokens,
    ]
    return [{"sentence_id": n - 5, "tokens": sentences[n % 6]} for n in range(30)]


def rated_answers() -> list[dict]:
    ratings = [
        ("I am happy.", "positive"),
        ("I am not happy.", "negative"),
        ("", "neutral"),
        ("unrated", None),
        ("odd label", "Positive"),
        (EDGE_CASE_TEXTS[8], "neutral"),
    ]
    return [
        {"rating_id": rating_id, "response": response, "sentiment": sentiment}
        for rating_id, (response, sentiment) in enumerate(ratings * 20)
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    stop_words = [
        "the",
        "the",
        "a",
        "is",
        "for",
        "money",
        "NAIRO",
        "don't",
        "a,the",
        ",",
    ]
    tags = [
        ("goat", "NN", 5),
        ("goat", "VB", 5),
        ("goats", "NNS", -1),
        ("Goats", "NNPS", 1),
        ("better", "JJR", 9),
        ("better", "JJ", 2),
        ("bought", "VBD", 1),
        ("we", "PRP", 1),
        ("walking", "NN", 1),
        ("οδος", "VBZ", 1),
    ]
    return {
        "raw_pages": raw_pages(),
        "crawl_ranges": crawl_ranges(),
        "load_payloads": load_payloads(),
        "recipients": recipients(),
        "responses": responses(),
        "name_genders": name_genders(),
        "gender_replies": gender_replies(),
        "dashboard_requests": dashboard_requests(),
        "stop_words": [{"word": word, "origin": "general"} for word in stop_words],
        "word_tags": [{"word": w, "tag": t, "weight": n} for w, t, n in tags],
        "tagged_sentences": tagged_sentences(),
        "rated_answers": rated_answers(),
    }
