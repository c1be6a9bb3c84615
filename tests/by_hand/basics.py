"""Reference implementations for tokenization, latest recipient records and answer joins."""

import hashlib
from collections import defaultdict

import regex

GROUP = ("gender", "campaign", "payment", "usdollar", "question")
RECIPIENT_COLUMNS = (
    "recipient_id name age country occupation completed campaign last_updated".split()
)
RESPONSE_COLUMNS = (
    "response_id recipient_id year payment usdollar localfx question response".split()
)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def month(timestamp):
    return f"{timestamp:%Y%m}"


def words(text):
    return regex.findall(r"\P{White_Space}+", text)


def tokens(text):
    return words(text.translate(dict.fromkeys(map(ord, ".,!?"), " ")))


def select_columns(row, *columns):
    return {column: row.get(column) for column in columns}


def group(rows, *columns):
    """Group rows by one column's value, or by a tuple of values for multiple columns."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(columns) > 1 else key[0]].append(row)
    return groups


def get_stop_words(tables):
    return {row["word"] for row in tables["stop_words"]}


def clean(text, stop_words):
    return " ".join(word for word in words(text) if word not in stop_words)


def current_rows(snapshots):
    """Return the latest snapshot for each recipient, keyed by recipient ID."""
    sort_columns = (
        "last_updated",
        "name",
        "campaign",
        "country",
        "completed",
        "age",
        "occupation",
    )

    def sort_key(row):
        return [
            () if row[column] is None else (row[column],) for column in sort_columns
        ]

    return {
        key: max(rows, key=sort_key)
        for key, rows in group(snapshots, "recipient_id").items()
    }


def join_answers(tables):
    recipients_by_id = current_rows(tables["recipients"])
    genders_by_name = group(tables["name_genders"], "name")
    return [
        answer | {"campaign": recipient["campaign"], "gender": gender}
        for answer in tables["responses"]
        if (recipient := recipients_by_id.get(answer["recipient_id"]))
        for gender in {row["gender"] for row in genders_by_name[recipient["name"]]}
        - {None}
    ]


def aggregate_rebuild(tables):
    stop_words = get_stop_words(tables)
    for answers in group(join_answers(tables), *GROUP).values():
        texts = [clean(answer["response"], stop_words) for answer in answers]
        yield select_columns(answers[0], *GROUP) | {
            "agg_response": ",".join(texts),
            "answers": len(texts),
            "words": sum(len(words(text)) for text in texts),
            "chars": len(",".join(texts)),
        }


stream_aggregate_refresh = aggregate_rebuild
