"""Text blocks labelled by hand, from which the page classifier learns.

One paragraph per page, one line per block in page order. The numbers are: 1
for article text and 0 for the rest; words; words in links; 2 inside an
article element, 1 inside the main part, 0 elsewhere; 1 if the markup calls
the place a menu, footer, sidebar, notice, advert or the like; 1 in a form.
"""

LABELLED_BLOCKS = """
0 1 1 0 1 0
0 2 2 0 1 0
0 9 0 0 1 0
1 7 0 2 0 0
1 64 0 2 0 0
1 1 0 2 0 0
1 48 3 2 0 0
0 12 0 2 1 0
1 5 5 2 0 0
1 3 3 2 0 0
0 70 2 2 1 0
0 5 1 0 1 0

0 6 6 0 1 0
0 31 0 0 1 0
1 11 0 2 0 0
1 2 0 2 0 0
1 9 9 2 0 0
1 13 1 2 0 0
1 4 0 2 0 0
1 26 0 2 0 0
0 16 16 2 1 0
0 44 0 2 1 0
0 23 0 0 1 0

0 15 2 0 0 0
0 48 0 0 0 0
1 1 0 2 0 0
1 10 0 2 0 0
1 8 8 2 0 0
1 17 17 2 0 0
1 6 0 2 0 0
1 12 0 2 0 0
0 86 1 0 0 0
0 21 0 0 0 0
0 13 0 0 1 0

0 28 0 0 1 0
0 1 0 0 1 0
1 14 0 2 0 0
1 3 0 2 0 0
1 11 2 2 0 0
0 10 0 2 1 0
1 130 0 2 0 0
1 12 12 2 0 0
1 6 6 2 0 0
1 55 0 2 0 0
1 21 20 2 0 0
0 7 7 2 1 0
1 9 0 2 0 0
0 5 5 2 1 0
1 15 15 2 0 0
0 110 0 0 1 0
0 37 1 0 1 0
0 2 2 0 1 0

0 12 0 0 0 0
0 7 7 0 0 0
1 5 0 1 0 0
1 13 0 1 0 0
1 10 10 1 0 0
1 8 0 1 0 0
1 17 0 1 0 0
0 19 0 1 1 0
0 33 0 0 0 0
0 9 0 0 0 0

0 4 4 0 0 0
0 6 0 0 0 0
1 5 0 2 0 0
1 2 0 2 0 0
1 90 1 2 0 0
0 55 0 0 0 0
0 8 0 0 0 0
0 30 0 0 1 0

0 3 0 0 0 0
1 6 0 1 0 0
1 41 2 1 0 0
1 4 0 1 0 0
1 2 2 1 0 0
0 60 0 0 0 0
0 11 0 1 1 0

0 1 1 0 0 0
0 1 1 0 0 0
0 2 2 0 0 0
1 8 0 0 0 0
1 52 0 0 0 0
1 37 2 0 0 0
1 6 0 0 0 0
1 71 0 0 0 0
1 24 1 0 0 0
0 3 3 0 0 0
0 4 4 0 0 0
0 7 1 0 0 0

0 2 2 0 0 0
0 3 3 0 0 0
0 5 5 0 0 0
0 3 0 0 0 0
0 9 9 0 0 0
0 11 11 0 0 0
0 8 8 0 0 0
1 5 0 0 0 0
1 83 4 0 0 0
1 3 0 0 0 0
1 29 0 0 0 0
1 12 0 0 0 0
1 45 1 0 0 0
0 2 2 0 0 0
0 6 6 0 0 0
0 6 0 0 0 0

0 40 0 0 1 0
0 12 12 0 1 0
1 9 0 0 0 0
1 33 0 0 0 0
1 18 0 0 0 0
1 57 0 0 0 0
0 25 0 0 1 0
0 66 3 0 1 0
0 5 0 0 1 0

0 2 2 0 0 1
0 3 3 0 0 1
1 7 0 0 0 1
1 62 0 0 0 1
1 44 2 0 0 1
0 3 0 0 0 1
0 2 0 0 0 1

0 1 1 0 0 1
1 6 0 0 0 1
1 30 0 0 0 1
1 26 0 0 0 1
0 1 0 0 0 1
0 4 0 0 0 1

0 2 2 0 0 1
1 51 1 0 0 1
0 1 0 0 0 1

1 7 0 0 0 0
1 58 0 0 0 0
0 4 0 0 0 1
0 9 0 0 0 1
0 1 0 0 0 1

1 3 0 0 0 0

1 35 0 0 0 0

1 12 0 0 0 0
1 5 0 0 0 0

1 6 0 0 0 0
1 22 0 0 0 0
1 2 0 0 0 0
1 40 0 0 0 0
1 3 0 0 0 0
1 75 1 0 0 0
1 4 0 0 0 0
1 28 0 0 0 0
1 1 0 0 0 0
1 90 0 0 0 0
1 2 0 0 0 0
1 19 0 0 0 0
1 31 2 0 0 0

0 3 3 0 0 0
1 6 0 0 0 0
1 15 0 0 0 0
1 21 0 0 0 0
1 8 0 0 0 0
1 16 1 0 0 0
0 5 5 0 0 0

0 14 14 0 0 0
0 10 10 0 0 0
0 13 12 0 0 0
0 9 9 0 0 0

0 1 1 0 0 0
0 2 0 0 0 0
0 1 1 0 0 0
1 10 0 0 0 0
1 120 6 0 0 0
1 95 0 0 0 0
0 4 3 0 0 0
0 10 7 0 0 0
0 5 2 0 0 0
"""
