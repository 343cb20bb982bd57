"""Prepare text corpora for training language models.

==================  ===========================================================================
``toxicity``        Score toxicity with character n-grams scaled by naive Bayes ratios.
``language``        Identify languages with unigram models summed over all segmentations.
``near_dedup``      Group near duplicates with BagMinHash signatures and exact overlap checks.
``suffix_dedup``    Remove repeated byte strings using two-stage suffix arrays.
``lz_dedup``        Remove passages seen in earlier documents by relative Lempel-Ziv parsing.
``line_dedup``      Remove lines that occur in many documents.
``decontamination`` Remove benchmark text using a generalised suffix automaton.
``mixing``          Mix sources to target weights by Sainte-Laguë apportionment.
``sharding``        Assign rows to regions, racks and shards by weighted hashing.
``chat``            Format conversations as length-limited windows with loss masks.
``neighbours``      Search embeddings using a hierarchical k-means tree.
``clustering``      Cluster embeddings by k-means in exact integer arithmetic.
``divergence``      Compare term usage across sources using segment trees with shared nodes.
==================  ===========================================================================

Document operators add their result columns to the input rows. A result column overwrites an input
column of the same name; all other columns pass through unchanged, regardless of name.
"""

from pyspark import cloudpickle

import effectframe

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(effectframe)
