"""Lowercase stop word lists."""

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i if in is it not of on or she that the they this to
    was we were which will with you
    als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())
