"""Contact lines of one person, over people made up for the test."""

from sluice.plans import contacts


def test_persons_match_through_chains(spark, scratch):
    people = [  # line_no, first_name, last_name, phone1, email
        (9, "Ann", "Lee", "1", "ann@example.com"),
        (4, " ann\t", "LEE", "1 ", "a.lee@example.com"),
        (7, "A.", "Lee", None, "A.LEE@example.com"),
        (2, "A.", "Lee", None, "other@example.com"),      # no phone: the name alone matches nothing
        (5, "ZO\u00cb", "De Wit", "2", " "),
        (6, "zo\u00eb", "de wit", "2", ""),
        (8, "zo\u00eb", "de  wit", "2", None),           # inner spaces count
        (1, None, "Lee", "1", None),
        (3, "Ann", "Lee", "1\n", None)]
    spark.createDataFrame(people, "line_no long, first_name string, last_name string, phone1 string, email string"
                          ).write.parquet(f"{scratch}/contacts.parquet")
    got = dict(contacts.link_persons(spark, scratch).collect())
    assert got == {9: 4, 4: 4, 7: 4, 2: 2, 5: 5, 6: 5, 8: 8, 1: 1, 3: 3}
