"""Evaluation of the saved model and the served lists against later, held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import accuracy, experiments, list_quality, trials
from marquee.operators.answers import compare_history_with_lists, filter_by_route
from marquee.operators.collaborative import candidates
from marquee.operators.lists import top_entries_per_user
from marquee.operators.splitting import mark_sampled_users, split_by_time
from marquee.settings import LIST_LENGTH
from marquee.sources.tables import Tables


def _test_ratings(tables: Tables) -> DataFrame:
    return split_by_time(tables.ratings())[1]


def rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE on held-out ratings and count those it cannot score."""
    tables = Tables(spark, data_dir)
    return accuracy.evaluate_rating_error(tables.model(), _test_ratings(tables))


def error_by_activity_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the saved model's error and unscored ratings by user activity tier."""
    tables = Tables(spark, data_dir)
    return accuracy.evaluate_by_activity_tier(
        tables.model(), *split_by_time(tables.ratings())
    )


def relevant_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking ground truth: the movies that each user liked in the test period."""
    return accuracy.collect_relevant_movies(
        accuracy.get_relevant_pairs(_test_ratings(Tables(spark, data_dir)))
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision@10, recall@10 and NDCG@10 for the saved model's raw rankings."""
    tables = Tables(spark, data_dir)
    return accuracy.model_ranking_metrics(tables.model(), _test_ratings(tables))


def sample_eval_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of test users, to make ranking evaluation cheaper."""
    users = mark_sampled_users(_test_ratings(Tables(spark, data_dir)))
    return users.filter("is_sampled").select("user_id")


def sampled_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's ranking metrics from a sample of test users."""
    tables = Tables(spark, data_dir)
    return accuracy.sampled_ranking_metrics(tables.model(), _test_ratings(tables))


def served_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's served list against the movies they liked in the test period."""
    tables = Tables(spark, data_dir)
    relevant = accuracy.get_relevant_pairs(_test_ratings(tables))
    return accuracy.ranking_metrics_per_user(
        top_entries_per_user(tables.served()), relevant
    )


def pooled_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's precision@10 and recall@10, micro-averaged over all test users."""
    tables = Tables(spark, data_dir)
    test = _test_ratings(tables)
    lists = candidates(tables.model(), LIST_LENGTH, accuracy.get_relevant_pairs(test))
    return accuracy.pooled_precision_recall(lists, test)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the catalog the served lists cover."""
    tables = Tables(spark, data_dir)
    return list_quality.coverage(tables.served(), tables.movies())


def intra_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure genre diversity within the served lists."""
    tables = Tables(spark, data_dir)
    return list_quality.diversity(tables.served(), tables.movies())


def exposure_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the served lists' popularity bias as exposure per catalog popularity decile."""
    tables = Tables(spark, data_dir)
    return list_quality.exposure_by_popularity(
        tables.served(), tables.ratings(), tables.movies()
    )


def sweep_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default lists and hybrid lists at six weights on accuracy, coverage and diversity."""
    tables = Tables(spark, data_dir)
    history, test = split_by_time(tables.ratings())
    return experiments.sweep_alpha(tables.model(), history, test, tables.movies())


def compare_cold_start_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genre-based lists, model lists and top-rated movies for cold-start users."""
    tables = Tables(spark, data_dir)
    history, test = split_by_time(tables.ratings())
    return experiments.compare_cold_start_methods(
        tables.model(), history, test, tables.movies()
    )


def overfetch_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users left with short or empty lists at each candidate pool size."""
    tables = Tables(spark, data_dir)
    return experiments.measure_overfetch_shortfall(tables.model(), tables.ratings())


def compare_list_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served lists with the saved model's lists for each user."""
    tables = Tables(spark, data_dir)
    history, test = split_by_time(tables.ratings())
    return experiments.compare_with_served(
        tables.model(), tables.served(), history, test
    )


def live_ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay live traffic as an A/B test of the served lists against the saved model's lists."""
    tables = Tables(spark, data_dir)
    requests = filter_by_route(tables.read("api_requests"), "recommend")
    return trials.ab_test_readout(
        requests, tables.events(), tables.served(), tables.model()
    )


def trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms of each live trial by the share of users who liked a recommended movie."""
    tables = Tables(spark, data_dir)
    return trials.trial_readout(
        tables.read("trial_answers"), tables.read("trial_ratings")
    )


def history_vs_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show requesting users' top-rated movies and top ten recommendations, for manual review."""
    tables = Tables(spark, data_dir)
    requests = filter_by_route(tables.read("api_requests"), "recommend")
    return compare_history_with_lists(
        requests, tables.ratings(), tables.served(), tables.movies()
    )
