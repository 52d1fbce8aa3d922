"""Fixed word lists the cleaning and vector-space rules depend on.

The values must stay exactly as listed for results to agree with the
classifier's training conventions, so they are spelled out in full.
"""

from __future__ import annotations

# Standard English stop-word list (179 words, lower case, as distributed with
# the common NLP toolkits).  Note that it contains "not", "no" and "very".
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're",
    "you've", "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he",
    "him", "his", "himself", "she", "she's", "her", "hers", "herself", "it", "it's",
    "its", "itself", "they", "them", "their", "theirs", "themselves", "what",
    "which", "who", "whom", "this", "that", "that'll", "these", "those", "am", "is",
    "are", "was", "were", "be", "been", "being", "have", "has", "had", "having",
    "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above",
    "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too", "very",
    "s", "t", "can", "will", "just", "don", "don't", "should", "should've", "now",
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn",
    "couldn't", "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn",
    "hasn't", "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't",
    "mustn", "mustn't", "needn", "needn't", "shan", "shan't", "shouldn",
    "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
]

# The 32 ASCII punctuation characters; each is dropped as a single-character token.
ASCII_PUNCTUATION = list("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")

# Placeholders inserted by link and mention masking; dropped as whole tokens.
PLACEHOLDERS = ["AT_USER", "URL"]

# Happy emoticons removed from live posts (46).
HAPPY_EMOTICONS = [
    ":-)", ":)", ";)", ":o)", ":]", ":3", ":c)", ":>", "=]", "8)", "=)", ":}",
    ":^)", ":-D", ":D", "8-D", "8D", "x-D", "xD", "X-D", "XD", "=-D", "=D",
    "=-3", "=3", ":-))", ":'-)", ":')", ":*", ":^*", ">:P", ":-P", ":P", "X-P",
    "x-p", "xp", "XP", ":-p", ":p", "=p", ":-b", ":b", ">:)", ">;)", ">:-)",
    "<3",
]

# Sad emoticons removed from live posts (26).
SAD_EMOTICONS = [
    ":L", ":-/", ">:/", ":S", ">:[", ":@", ":-(", ":[", ":-||", "=L", ":<",
    ":-[", ":-<", "=\\", "=/", ">:(", ":(", ">.<", ":'-(", ":'(", ":\\", ":-c",
    ":c", ":{", ">:\\", ";(",
]

# Spam vocabulary: Porter stems, in column-index order 0..15.
SPAM_VOCABULARY = [
    "invest", "free", "click", "visit", "open", "attach", "call", "number",
    "money", "out", "extra", "offer", "avail", "pension", "opportun", "chanc",
]

# Vocabulary terms that the vectoriser's own English stop list discards.
VECTORIZER_STOP_TERMS = ["call", "out"]

# Label names.
LIVE_LABELS = ["Positive", "Negative", "Neutral"]
EVAL_LABELS = ["positive", "negative", "neutral"]
