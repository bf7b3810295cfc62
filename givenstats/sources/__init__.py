"""Inputs and outputs: feed lines, ZIP archives, bulk text and the stored warehouse."""
