"""Small feeds built by the tests.  All names and values are made up for the tests."""

# Edge feed: padded and case/accent variants, a quoted comma, missing and
# unparseable numbers, a fractional day, a fraction whose product is not
# exact in binary, a negative amount and a late, earlier date.
EDGE = [
    ("1", "2026-01-05", "  José Peña ", "P1", "Book A", "Cat X", "2", "5", "North", "10"),
    ("2", "2026-01-05", "JOSE PENA", "P1", "Book A", "Cat Y", "1", "5", "North", "5"),
    ("3", "2026-01-06", "Only Rejected", "P2", "Book B", "Cat X", "2", "5", "South", "11"),
    ("3", "2026-01-06", "Only Rejected", "P2", "Book B", "Cat X", "2", "5", "South", "10"),
    ("1", "junk", "Only Rejected", "P2", "Book B", "Cat X", "2", "5", "South", "99"),
    ("4", "2026-01-07", "Student C", "P2", "Book B", "Cat X", "abc", "5", "South", "10"),
    ("5", "2026-01-07", "Student C", "P2", "Book B", "Cat X", None, "5", "South", None),
    ("6", "2026-01-07", None, "P2", 'Book, "C"', "Cat X", "1", "0", "South", "0"),
    ("7", "2026-01-08", "NA", "P2", "Book B", "Cat X", "2.5", "2", "South", "5"),
    ("8", "2026-01-08", "Student C", "P2", "Book B", "Cat X", "3", "0.1", "South", "0.3"),
    ("9", "2026-01-02", "Student C", "P2", "Book B", "Cat X", "-2", "5", "South", "-10"),
]

# Six loans to load, then one with a wrong total and one whose id is taken.
SAMPLE = [
    ("71", "2026-03-02", "Ada Fern", "LAW", "Tides", "Science", "3", "2.50", "Harbour", "7.50"),
    ("72", "2026-03-02", "Bo Lind", "ART", "Tides", "Science", "4", "0", "Hill", "0"),
    ("73", "2026-03-03", "Ada Fern", "LAW", "Maps", "Travel", "10", "1", "Harbour", "10"),
    ("74", "2026-03-05", "Cy Moss", "LAW", "Masks", "Theatre", "2", "6", "Harbour", "12"),
    ("75", "2026-03-05", "Bo Lind", "ART", "Maps", "Travel", "5", "3", "Harbour", "15"),
    ("76", "2026-03-09", "Di Rook", "MED", "Bones", "Science", "8", "1.25", "Hill", "10"),
    ("77", "2026-03-09", "Ev Sand", "MED", "Bones", "Science", "2", "2", "Hill", "5"),
    ("72", "2026-03-10", "Di Rook", "MED", "Tides", "Science", "1", "1", "Harbour", "1"),
]
