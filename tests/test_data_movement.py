"""How often trips are moved or sorted on the way to the tables."""
from cabflow.operators import cleaning, star
from cabflow.plans import quality_history
from cabflow.sources.tables import write_table
from tests.rows import raw_df, row
from tests.test_plans import plan_text


def typed_trips(spark, workdir):
    return cleaning.cast_trips(write_table(raw_df(spark, row(), row(vendorid="2")), f"{workdir}/raw"))


def test_routes_are_shuffled_once(spark, workdir):
    trips = write_table(cleaning.clean_trips(typed_trips(spark, workdir), 1), f"{workdir}/trips")
    assert plan_text(star.dim_location(trips)).count("Exchange") == 1


def test_faults_are_sorted_only_after_trips_are_dealt(spark, workdir):
    before_exchange = plan_text(quality_history.faults_by_load(typed_trips(spark, workdir), 1)).split("Exchange")[-1]
    assert "Sort" not in before_exchange and "WindowGroupLimit" not in before_exchange
