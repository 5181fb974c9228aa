SELECT code, side, markup FROM $stream_markups
