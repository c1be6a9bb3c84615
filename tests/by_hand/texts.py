"""Reference implementations of POS tagging, word clouds, keyword centrality and question clustering."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise

import regex

from tests.by_hand.basics import (
    aggregate_rebuild,
    clean,
    group,
    join_answers,
    month,
    get_stop_words,
    tokens,
)
from tests.by_hand.records import response_payload_load

COUNTED_TAGS = "NN NNP NNS VB VBD VBG VBN VBP VBZ JJR JJS".split()


def get_lowercase_stop_words(tables):
    return {word.lower() for word in get_stop_words(tables)}


def get_response_texts(tables):
    return [row["response"] for row in tables["responses"]]


def answer_tagging(tables):
    tag_by_word = {
        word: min(rows, key=lambda row: (-row["weight"], row["tag"]))["tag"]
        for word, rows in group(tables["word_tags"], "word").items()
    }

    def tag_word(word):
        fallback_rules = {
            "CD": word[0] in "0123456789",
            "VBG": word.endswith("ing"),
            "VBD": word.endswith("ed"),
            "JJS": word.endswith("est"),
        }
        return tag_by_word.get(
            word,
            tag_by_word.get(
                word.lower(), next(filter(fallback_rules.get, fallback_rules), "NN")
            ),
        )

    for row in tables["responses"]:
        words = tokens(row["response"])
        yield row | {"words": words, "tags": [tag_word(word) for word in words]}


def extract_term_lists(texts, stop_words):
    """Return each text's normalized terms in order, with None in place of each dropped token."""

    def normalize_token(token):
        stripped = token.strip("'").removesuffix("'s")
        return (
            None
            if regex.fullmatch("[0-9]*", stripped) or stripped in stop_words
            else stripped
        )

    term_lists = [
        [
            normalize_token(token)
            for token in regex.findall(r"[\p{L}\p{M}0-9']+", t.lower())
        ]
        for t in texts
    ]
    vocabulary = {term for terms in term_lists for term in terms} - {None}
    plural_to_singular = {
        w: w[:-1]
        for w in vocabulary
        if w[-1] == "s" and w[-2:] != "ss" and w[:-1] in vocabulary
    }
    return [
        [plural_to_singular.get(term, term) for term in terms] for terms in term_lists
    ]


def count_terms(term_lists):
    return Counter(term for terms in term_lists for term in terms if term)


def score_bigrams(term_lists):
    bigrams = [
        pair for terms in term_lists for pair in pairwise(terms) if None not in pair
    ]
    first_counts = Counter(a for a, _ in bigrams)
    second_counts = Counter(b for _, b in bigrams)
    for (a, b), count in Counter(bigrams).items():
        contingency = [
            [count, first_counts[a] - count],
            [
                second_counts[b] - count,
                len(bigrams) - first_counts[a] - second_counts[b] + count,
            ],
        ]
        score = 2 * sum(
            observed
            * math.log(
                observed
                * len(bigrams)
                / (sum(row) * (contingency[0][j] + contingency[1][j]))
            )
            for row in contingency
            for j, observed in enumerate(row)
            if observed
        )
        if score > 30 and count * len(bigrams) > first_counts[a] * second_counts[b]:
            yield {
                "first_term": a,
                "second_term": b,
                "occurrences": count,
                "score": score,
            }


def cloud_terms(tables):
    counts = count_terms(
        extract_term_lists(get_response_texts(tables), get_lowercase_stop_words(tables))
    )
    max_count = max(counts.values(), default=0)
    return [
        {"term": t, "occurrences": n, "weight": n / max_count}
        for t, n in counts.items()
    ]


def cloud_phrases(tables):
    return score_bigrams(
        extract_term_lists(get_response_texts(tables), get_lowercase_stop_words(tables))
    )


def filter_dashboard_rows(rows):
    return [
        row for row in rows if row["usdollar"] is not None and row["usdollar"] < 1000
    ]


def dashboard_dataset(tables):
    return filter_dashboard_rows(aggregate_rebuild(tables))


def selection(request):
    category_filters = (
        frozenset(request[name]) for name in ("genders", "questions", "campaigns")
    )
    return (*category_filters, request["min_amount"], request["max_amount"])


def filter_answers(answers, filters):
    genders, questions, campaigns, min_amount, max_amount = filters
    apply_amount_filter = min_amount > 1 or any(
        answer["usdollar"] > max_amount for answer in answers
    )
    return [
        answer
        for answer in answers
        if (not genders or answer["gender"] in genders)
        and (not questions or answer["question"] in questions)
        and (not campaigns or answer["campaign"] in campaigns)
        and (not apply_amount_filter or min_amount <= answer["usdollar"] <= max_amount)
    ]


def cloud(texts, stop_words):
    """Return all (term, occurrences) pairs for a word cloud, most frequent first."""
    term_lists = extract_term_lists(texts, stop_words)
    counts = count_terms(term_lists)
    for bigram in score_bigrams(term_lists):
        a = bigram["first_term"]
        b = bigram["second_term"]
        occurrences = bigram["occurrences"]
        counts[f"{a} {b}"] = occurrences
        counts[a] -= occurrences
        counts[b] -= occurrences
    return sorted((+counts).items(), key=lambda item: (-item[1], item[0]))


def dashboard_word_cloud(tables):
    stop_words = get_stop_words(tables)
    answers = [
        a | {"text": clean(a["response"], stop_words)}
        for a in filter_dashboard_rows(join_answers(tables))
    ]
    requests_by_filters = defaultdict(dict)
    for request in sorted(tables["dashboard_requests"], key=lambda r: r["request_id"]):
        if request["kind"] == "cloud":
            limit = 200 if request["max_words"] is None else request["max_words"]
            requests_by_filters[selection(request)].setdefault(
                limit, request["request_id"]
            )
    for filters, request_id_by_limit in requests_by_filters.items():
        terms = cloud(
            [answer["text"] for answer in filter_answers(answers, filters)],
            get_lowercase_stop_words(tables),
        )
        for limit, request_id in request_id_by_limit.items():
            for rank, (term, occurrences) in enumerate(terms[: max(limit, 0)], 1):
                yield {
                    "request_id": request_id,
                    "term": term,
                    "occurrences": occurrences,
                    "term_rank": rank,
                    "weight": occurrences / terms[0][1],
                }


def editions(tables):
    """Return the answers for each requested month, with cleaned `text`, `words` and POS `tags`."""
    stop_words = get_stop_words(tables)
    answers_by_month = {}
    for snapshot_month in {
        month(request["requested_at"]) for request in tables["dashboard_requests"]
    }:
        prior_payloads = [
            row
            for row in tables["load_payloads"]
            if month(row["queued_at"]) < snapshot_month
        ]
        responses = tables["responses"] + response_payload_load(
            {"load_payloads": prior_payloads}
        )
        answers = filter_dashboard_rows(join_answers(tables | {"responses": responses}))
        texts = [clean(answer["response"], stop_words) for answer in answers]
        cleaned = [
            a | {"response": text, "text": text} for a, text in zip(answers, texts)
        ]
        answers_by_month[snapshot_month] = list(
            answer_tagging(tables | {"responses": cleaned})
        )
    return answers_by_month


def dashboard_monthly_publish(tables):
    for snapshot_month, answers in editions(tables).items():
        for control in ("gender", "question", "campaign", "usdollar"):
            for choice_no, (choice, rows) in enumerate(
                sorted(group(answers, control).items()), 1
            ):
                yield {
                    "month": snapshot_month,
                    "control": control,
                    "choice": str(choice),
                    "choice_no": choice_no,
                    "answers": len(rows),
                    "tokens": sum(len(row["words"]) for row in rows),
                }


def dashboard_monthly_serve(tables):
    answers_by_month = editions(tables)

    @cache
    def compute_term_counts(snapshot_month, filters, kind):
        matches = filter_answers(answers_by_month[snapshot_month], filters)
        if kind == "cloud":
            return len(matches), cloud(
                [answer["text"] for answer in matches], get_lowercase_stop_words(tables)
            )
        tagged_words = (
            pair for answer in matches for pair in zip(answer["words"], answer["tags"])
        )
        counts = Counter(word for word, tag in tagged_words if tag in COUNTED_TAGS)
        return len(matches), sorted(
            counts.items(), key=lambda item: (-item[1], item[0])
        )

    for request in tables["dashboard_requests"]:
        if request["kind"] in ("count", "cloud"):
            snapshot_month = month(request["requested_at"])
            match_count, terms = compute_term_counts(
                snapshot_month, selection(request), request["kind"]
            )
            if request["kind"] == "cloud":
                limit = 200 if request["max_words"] is None else request["max_words"]
                terms = terms[: max(limit, 0)]
            yield request | {
                "month": snapshot_month,
                "answers": match_count,
                "too_narrow": not match_count,
                "terms": len(terms),
                "occurrences": sum(occurrences for _, occurrences in terms),
                "top_term": terms[0][0] if terms else None,
            }


def keyword_centrality(tables):
    stop_words = get_lowercase_stop_words(tables)
    graph = defaultdict(Counter)
    for text in get_response_texts(tables):
        for a, b in pairwise(
            word for word in tokens(text.lower()) if word not in stop_words
        ):
            if a != b:
                graph[a][b] += 1
                graph[b][a] += 1
    strength = {word: neighbours.total() for word, neighbours in graph.items()}
    scores = dict.fromkeys(graph, 1.0)
    for _ in range(20):
        scores = {
            word: 0.15
            + 0.85
            * sum(scores[n] * weight / strength[n] for n, weight in neighbours.items())
            for word, neighbours in graph.items()
        }
    return [
        {
            "word": word,
            "neighbours": len(neighbours),
            "strength": strength[word],
            "score": scores[word],
        }
        for word, neighbours in graph.items()
    ]


def question_wording_families(tables):
    answer_counts = Counter(row["question"] for row in tables["responses"])
    token_sets = {
        q: set(regex.findall(r"[\p{L}0-9]+", q.lower())) for q in answer_counts
    }
    clusters = {question: {question} for question in answer_counts}
    for a, b in combinations(answer_counts, 2):
        is_similar = token_sets[a] and 4 * len(
            token_sets[a] & token_sets[b]
        ) >= 3 * len(token_sets[a] | token_sets[b])
        if is_similar and b not in clusters[a]:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    for question, members in clusters.items():
        yield {
            "question": question,
            "answers": answer_counts[question],
            "family": min(members, key=lambda member: (-answer_counts[member], member)),
            "wordings": len(members),
            "family_answers": sum(answer_counts[member] for member in members),
        }
