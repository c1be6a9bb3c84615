"""Shared DuckDB SQL fragments for the reference queries."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def tokens(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}.,!?]+')"


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB lacks the dotted I and final sigma rules."""
    dotted_i_expr = f"replace({text}, chr(304), 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def kept(items: str, stop_list: str = "exact") -> str:
    """Build SQL that removes stop words from `items`, using one of the two `STOP_LISTS` lists."""
    return f"list_filter({items}, lambda item: NOT list_contains(stop_lists.{stop_list}, item))"


def join_with_spaces(items: str) -> str:
    return f"coalesce(array_to_string({items}, ' '), '')"


CLEANED_TOKENS = tokens(join_with_spaces(kept(words("response"))))
KEYWORDS = kept(tokens(lower("response")), "lowered")

STOP_LISTS = f"""stop_lists AS (
    SELECT coalesce(list(word), []) AS exact, coalesce(list({lower("word")}), []) AS lowered
    FROM stop_words)"""

CURRENT_ROWS = """current_rows AS (
    SELECT * FROM recipients
    QUALIFY 1 = row_number() OVER (
        PARTITION BY recipient_id
        ORDER BY last_updated DESC, name DESC, campaign DESC, country DESC, completed DESC,
                 age DESC NULLS LAST, occupation DESC NULLS LAST))"""

JOINED_ANSWERS = f"""{CURRENT_ROWS},
joined AS (
    SELECT responses.*, age, country, occupation, campaign, gender
    FROM responses
    JOIN current_rows USING (recipient_id)
    JOIN (SELECT DISTINCT name, gender FROM name_genders WHERE gender IS NOT NULL) USING (name))"""

SHOWN_ANSWERS = (
    f"{JOINED_ANSWERS}, shown AS (SELECT * FROM joined WHERE usdollar < 1000)"
)


def word_class_cte(uses: str) -> str:
    """Build the `classed` CTE: the rows of table `uses` whose `word` has a `word_class`."""
    return f"""dictionary AS (
    SELECT word, first(tag ORDER BY weight DESC, tag) AS tag FROM word_tags GROUP BY word),
tagged AS (
    SELECT u.*, coalesce(own.tag, lowered.tag, CASE
        WHEN regexp_matches(u.word, '^[0-9]') THEN 'CD' WHEN suffix(u.word, 'ing') THEN 'VBG'
        WHEN suffix(u.word, 'ed') THEN 'VBD' WHEN suffix(u.word, 'est') THEN 'JJS'
        ELSE 'NN' END) AS tag
    FROM {uses} u
    LEFT JOIN dictionary own ON own.word = u.word
    LEFT JOIN dictionary lowered ON lowered.word = {lower("u.word")}),
classed AS (
    SELECT *, CASE WHEN tag IN ('NN', 'NNP', 'NNS') THEN 'noun'
                   WHEN tag IN ('VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ') THEN 'verb'
                   WHEN tag IN ('JJR', 'JJS') THEN 'adjective' END AS word_class
    FROM tagged WHERE word_class IS NOT NULL)"""


def utc_month(timestamp: str) -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y%m')"
