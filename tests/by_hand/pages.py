"""Reference page queries, using a document tree built with the standard library's HTML parser."""

import html
import re
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise

import regex

from tests.by_hand.basics import group, md5, month, select_columns, words

NOT_FOUND_NOTICE = "Sorry, the recipient you're looking for can't be found"
PROFILE_FIELDS = {
    "age": "age",
    "country": "country",
    "occupation": "occupation",
    "campaign": "project",
}
SECTION_ITEM_CLASSES = {
    "prompts": "survey-prompt",
    "answers": "survey-answer",
    "amounts": "transfer-amount-content",
    "times": "phase-time",
}


@dataclass
class Div:
    attributes: dict
    pieces: list = field(default_factory=list)
    below: list = field(default_factory=list)

    def text(self):
        return regex.sub(
            r"\A\p{White_Space}+|\p{White_Space}+\Z", "", "".join(self.pieces)
        )

    def find(self, name):
        def matches_class(classes):
            return classes == name if " " in name else name in classes.split()

        return [
            div
            for div in self.below
            if matches_class(div.attributes.get("class") or "")
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Div({})]

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            div = Div(dict(reversed(attrs)))
            for ancestor in self.path:
                ancestor.below.append(div)
            self.path.append(div)

    def handle_endtag(self, tag):
        if tag == "div" and len(self.path) > 1:
            self.path.pop()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            for div in self.path:
                div.pieces.append(data)


@cache
def tree(source):
    builder = TreeBuilder()
    builder.feed(
        source
        if "</html>" in source
        else re.sub(r"(</?|&#?[A-Za-z0-9]*)\Z", "", source)
    )
    builder.close()
    return builder.path[0]


@cache
def facts(source):
    root = tree(source)
    divs = {"name": root.find("card-name card-name-profile")}
    for field_name, suffix in PROFILE_FIELDS.items():
        containers = root.find(f"fact fact-{suffix}")
        divs[field_name] = containers and containers[0].find("fact-content")
    texts = {
        name: matches[0].text() if matches else None for name, matches in divs.items()
    }
    return texts | {"completed": bool(root.find("no-updates-message"))}


def kind(source):
    if source is None:
        return "request_error"
    if NOT_FOUND_NOTICE in html.unescape(source):
        return "no_profile"
    required = select_columns(facts(source), "name", "campaign")
    return "unknown_error" if None in required.values() else "profile"


def fetches(tables):
    """Return fetches deduplicated by (rid, fetched_at), oldest first."""
    deduplicated = (
        rows[0] for rows in group(tables["raw_pages"], "rid", "fetched_at").values()
    )
    return sorted(deduplicated, key=lambda fetch: fetch["fetched_at"])


def newest(tables):
    return {fetch["rid"]: fetch for fetch in fetches(tables)}


def get_archived_pages(tables):
    """Return the latest non-null page by month and rid, with months in chronological order."""
    pages_by_month = {}
    for fetch in fetches(tables):
        if fetch["html"] is not None:
            pages_by_month.setdefault(month(fetch["fetched_at"]), {})[
                fetch["rid"]
            ] = fetch
    return pages_by_month


def profiles(page_fetches):
    return [fetch for fetch in page_fetches if kind(fetch["html"]) == "profile"]


def number(pattern, text):
    match = re.search(pattern, text or "")
    value = int(match[1].replace(",", "")) if match else None
    return value if match and value < 2**63 else None


def year_before(timestamp, unit, quantity):
    if unit is None or quantity is None:
        return None
    if unit in ("year", "month"):
        months = quantity * (12 if unit == "year" else 1)
        return (timestamp.year * 12 + timestamp.month - 1 - months) // 12
    return (timestamp - timedelta(**{f"{unit}s": quantity})).year


def parse_relative_time(text, legacy):
    units = (
        "year month day hour" if legacy else "year month week day hour minute"
    ).split()
    digits = re.search("[1-9]+" if legacy else "[0-9]+", text)
    if digits:
        quantity = int(digits[0]) if len(digits[0]) <= 3 else None
    else:
        quantity = 1 if not legacy and {"a", "an"} & set(words(text)) else None
    return next((unit for unit in units if unit in text), None), quantity


def sections(fetch, legacy=False):
    """Yield each section of a fetched page with all of its parsed fields."""
    lookahead = "" if legacy else "(?![0-9])"
    for name in {
        "enrollment",
        *re.findall("payment_[0-9]{1,2}" + lookahead, fetch["html"]),
    }:
        divs = tree(fetch["html"]).below
        container = next(
            (
                d
                for d in divs
                if re.search(name + lookahead, d.attributes.get("id") or "")
            ),
            None,
        )
        items = {
            k: [d.text() for d in container.find(c)] if container else []
            for k, c in SECTION_ITEM_CLASSES.items()
        }
        amount_text, time_text = (
            next(iter(items[k]), None) for k in ("amounts", "times")
        )
        unit, quantity = parse_relative_time(time_text or "", legacy)
        payment = number("([1-9]+)" if legacy else "([0-9]+)", name)
        yield select_columns(fetch, "rid", "fetched_at") | items | {
            "recipient_id": fetch["rid"],
            "section": name,
            "payment": 0 if name == "enrollment" else payment,
            "has_container": container is not None,
            "amount_text": amount_text,
            "usdollar": number(
                r"\$([1-9]+)" if legacy else r"\$([0-9][0-9,]*)", amount_text
            ),
            "localfx": number("([0-9]+)" if legacy else "([0-9][0-9,]*)", amount_text),
            "time_text": time_text,
            "unit": unit,
            "quantity": quantity,
            "year": year_before(fetch["fetched_at"], unit, quantity),
        }


def answers(page_sections):
    return [
        section
        | {
            "item_no": item_no,
            "response_id": md5(f"{section['rid']}{section['section']}{response}"),
            "question": question,
            "response": response,
        }
        for section in page_sections
        if section["year"] is not None
        for item_no, (question, response) in enumerate(
            zip(section["prompts"], section["answers"], strict=False), 1
        )
    ]


def details(fetch):
    profile = facts(fetch["html"])
    age = (
        int(profile["age"])
        if re.fullmatch("[0-9]{1,18}", profile["age"] or "")
        else None
    )
    bad_age = profile["age"] is not None and age is None
    missing_flags = {
        f"no_{field_name}": profile[field_name] is None for field_name in PROFILE_FIELDS
    }
    return (
        profile
        | missing_flags
        | {
            "recipient_id": fetch["rid"],
            "last_updated": fetch["fetched_at"],
            "age": age,
            "bad_age": bad_age,
            "loadable": profile["country"] is not None and not bad_age,
        }
    )


def page_details_extract(tables):
    return map(details, profiles(fetches(tables)))


def page_sections_extract(tables):
    return [
        section for fetch in profiles(fetches(tables)) for section in sections(fetch)
    ]


def section_amounts(tables):
    return [
        section for section in page_sections_extract(tables) if section["has_container"]
    ]


section_years = section_amounts


def page_answers_extract(tables):
    return answers(page_sections_extract(tables))


def legacy_answers_extract(tables):
    def has_fatal_error(section):
        if not section["times"] or section["payment"] is None:
            return True
        return section["unit"] and not re.search("[1-9]", section["time_text"])

    for fetch in profiles(fetches(tables)):
        page_sections = list(sections(fetch, legacy=True))
        if not any(map(has_fatal_error, page_sections)):
            yield from answers(page_sections)


def page_changes(tables):
    for history in group(profiles(fetches(tables)), "rid").values():
        for previous, current in pairwise(history):
            old, new = (
                {
                    s["section"]: s["answers"]
                    for s in sections(fetch)
                    if s["has_container"]
                }
                for fetch in (previous, current)
            )
            previous_profile = facts(previous["html"])
            yield current | {
                "previous_at": previous["fetched_at"],
                "changed": [
                    k
                    for k, v in facts(current["html"]).items()
                    if v != previous_profile[k]
                ],
                "new_sections": sorted(new.keys() - old.keys()),
                "lost_sections": sorted(old.keys() - new.keys()),
                "edited_sections": sorted(
                    k for k in old.keys() & new.keys() if old[k] != new[k]
                ),
            }


def missing_detail_report(tables):
    flags = ("no_age", "no_country", "no_occupation", "bad_age", "completed")
    latest_profiles = map(details, profiles(newest(tables).values()))
    for campaign, rows in group(latest_profiles, "campaign").items():
        counts = {flag: sum(row[flag] for row in rows) for flag in flags}
        yield {"campaign": campaign, "profiles": len(rows)} | counts


def warehouse_reconciliation(tables):
    stored_by_id = group(tables["responses"], "recipient_id")
    for fetch in profiles(newest(tables).values()):
        parsed_by_payment = group(answers(sections(fetch)), "payment")
        stored_by_payment = group(stored_by_id[fetch["rid"]], "payment")
        for payment in {*parsed_by_payment, *stored_by_payment}:
            parsed_rows, stored_rows = (
                parsed_by_payment[payment],
                stored_by_payment[payment],
            )
            amount_differs, text_differs = (
                group(parsed_rows, *columns).keys()
                != group(stored_rows, *columns).keys()
                for columns in (("usdollar", "localfx"), ("question", "response"))
            )
            discrepancies = {
                "not_loaded": not stored_rows,
                "not_on_page": not parsed_rows,
                "amount_differs": amount_differs,
                "text_differs": text_differs,
            }
            yield {
                "recipient_id": fetch["rid"],
                "payment": payment,
                "page_answers": len(parsed_rows),
                "stored_answers": len(stored_rows),
                "status": next(filter(discrepancies.get, discrepancies), "same"),
            }


def page_folder_restore(tables):
    pages_by_month = get_archived_pages(tables)
    for rid, fetch in (
        pages_by_month[max(pages_by_month)].items() if pages_by_month else ()
    ):
        yield {
            "rid": rid,
            "html_bytes": len(fetch["html"].encode()),
            "html_md5": md5(fetch["html"]),
            "not_found": kind(fetch["html"]) == "no_profile",
        }


def stream_page_ingest(tables):
    for rows in group(page_answers_extract(tables), "rid", "payment").values():
        yield from (row for row in rows if row["fetched_at"] == rows[0]["fetched_at"])


def stream_fetch_health(tables):
    hourly_fetches = (
        fetch | {"hour": fetch["fetched_at"].replace(minute=0, second=0, microsecond=0)}
        for fetch in fetches(tables)
    )
    for hour, rows in group(hourly_fetches, "hour").items():
        statuses = [kind(row["html"]) for row in rows]
        yield {
            "hour_start": hour,
            "fetches": len(rows),
            "request_errors": statuses.count("request_error"),
            "not_found": statuses.count("no_profile"),
            "profiles": statuses.count("profile"),
            "unknown_errors": statuses.count("unknown_error"),
            "html_bytes": sum(len((row["html"] or "").encode()) for row in rows),
            "on_schedule": (hour + timedelta(days=1)).day == 1,
        }
