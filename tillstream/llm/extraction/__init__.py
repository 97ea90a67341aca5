"""Extract the main content of web pages using a linear-chain conditional random field over their leaf blocks."""
