"""Multi-step jobs: each reads stored state and landed replies, applies the
operators in order and writes a new snapshot of every table it changes."""
