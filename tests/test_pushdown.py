from corretaje.functions.dates import Month
from corretaje.plans.commissions.reports import premium_results
from corretaje.sources.back_office import BackOffice
from tests.building import make_period


def test_premium_results_push_down_credit_key_range_to_transaction_scan(
    spark, tables, capsys
):
    june, july = Month(2024, 6), Month(2024, 7)
    data_dir = tables(
        catalogo=[make_period(1, june), make_period(2, july)],
        cs_credit=[
            {"periodseq": seq, "salestransactionseq": key}
            for seq, key in [(1, 3), (2, 40), (2, 55), (1, 90)]
        ],
    )
    office = BackOffice(spark, data_dir)
    premium_results(
        office.credits, office.transactions, office.agents, office.catalog, [july]
    ).explain("formatted")
    expected_filters = [
        "GreaterThanOrEqual(salestransactionseq,40)",
        "LessThanOrEqual(salestransactionseq,55)",
    ]
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "cs_salestransaction.parquet" in node
    ]
    assert scans and all(
        predicate in scan for scan in scans for predicate in expected_filters
    )
