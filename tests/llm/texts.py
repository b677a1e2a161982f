"""Texts made up for the tests: odd white space, long words, mixed scripts."""

ODD_TEXTS = [
    "", None, " ", "a", "\n\n", "  two  blanks  ", "Tab\tand\x0bother\x0cspaces\r\n", "it's WE'LL they'd",
    "café café École H̱ İstanbul K ẞ", "x" * 5000, "naïve," * 300, "***a%%% 12345 3.14 $$$",
    "<|endoftext|> and <|STARTOFTEXT|>x", "日本語の文章です。 　 full width", "\U0001f600 emoji \U0001f469‍\U0001f52c", "\x00 nul \x1c\x1d",
    "▁under ▁▁ lines", "    four\n        eight", "ẗ ไทย שלום مرحبا", "<s> </s> <unk> <0x0A>", "end ", "The the THE the. the, the!",
]
