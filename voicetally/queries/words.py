"""Text analysis queries over survey answers."""

from pyspark.sql import DataFrame, SparkSession

from voicetally.operators import centrality, cloud, estimates, word_counts
from voicetally.operators.answers import with_recipient_details
from voicetally.operators.stop_words import clean_exact_and_normalized
from voicetally.operators.tagging import tag_answers
from voicetally.queries import common
from voicetally.scratch import materialize
from voicetally.sources.inputs import Inputs


def answers_without_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stop words from each answer, both by exact match and ignoring case and punctuation."""
    inputs = Inputs(spark, folder)
    return clean_exact_and_normalized(
        inputs.spread("responses"), common.stop_words(inputs)
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token in the raw answers with its frequency, recipient count and rank."""
    counts = word_counts.count_raw_tokens(Inputs(spark, folder).spread("responses"))
    return word_counts.rank_words(counts)


def answer_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Return each answer's tokens with their dictionary-based part-of-speech tags."""
    inputs = Inputs(spark, folder)
    return tag_answers(inputs.spread("responses"), common.build_tagger(inputs))


def word_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count and rank nouns, verbs and adjectives across all answers."""
    inputs = Inputs(spark, folder)
    counts = word_counts.count_word_classes(
        inputs.spread("responses"),
        common.stop_words(inputs),
        common.build_tagger(inputs),
    )
    return word_counts.rank_words(counts, ["word_class"])


def cloud_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unigram weights for a word cloud of all answers."""
    inputs = Inputs(spark, folder)
    counts = cloud.count_words(inputs.spread("responses"), common.stop_words(inputs))
    return cloud.weighted_terms(cloud.count_stems(counts))


def cloud_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find bigram collocations to treat as single terms in a word cloud of all answers."""
    inputs = Inputs(spark, folder)
    responses = inputs.spread("responses")
    bigram_counts = cloud.count_neighbours(
        responses, "response", common.stop_words(inputs)
    )
    return cloud.find_collocations(
        materialize(cloud.count_stems(bigram_counts)), cloud.count_pairs(bigram_counts)
    )


def top_nouns_by_age_and_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 nouns by recipient count per 10-year age and $100 amount bucket."""
    inputs = Inputs(spark, folder)
    answers = with_recipient_details(
        inputs.spread("responses"), inputs["recipients"], "age"
    )
    return word_counts.top_nouns_by_bucket(
        answers, common.stop_words(inputs), common.build_tagger(inputs)
    )


def distinctive_words_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's female-to-male frequency ratio, based on inferred recipient gender."""
    inputs = Inputs(spark, folder)
    return word_counts.gender_frequency_ratios(
        common.answers(inputs), common.stop_words(inputs)
    )


def word_trends_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of answers containing each word, year over year."""
    inputs = Inputs(spark, folder)
    return word_counts.yearly_shares(
        inputs.spread("responses"), common.stop_words(inputs)
    )


def sampled_profile_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a sample of every tenth recipient by comparing its word shares to the full data."""
    inputs = Inputs(spark, folder)
    return word_counts.compare_with_sample(
        inputs.spread("responses"), common.stop_words(inputs)
    )


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each question's frequent words with a sketch, for a quick word cloud preview."""
    inputs = Inputs(spark, folder)
    return estimates.estimate_frequent_words(
        inputs.spread("responses"), common.stop_words(inputs)
    )


def keyword_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Score keywords by centrality in the co-occurrence graph rather than by frequency."""
    inputs = Inputs(spark, folder)
    edges = centrality.build_word_edges(
        inputs.spread("responses"), common.stop_words(inputs)
    )
    return centrality.compute_centrality(edges)
