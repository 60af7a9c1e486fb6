"""Cleaning of raw tables for the silver layer."""
