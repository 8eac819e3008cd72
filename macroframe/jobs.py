"""Registry of the jobs available from the CLI, keyed by name."""

from macroframe.plans.assistant import chat_agent, routing, sql_agent, text_to_sql
from macroframe.plans.chat import memory, prompts
from macroframe.plans.learning import contraction, curves, forecast, questions
from macroframe.plans.loading import (
    database,
    exports,
    groups,
    refresh,
    staged,
    warehouse,
)
from macroframe.plans.reports import adhoc, cycles, measures, named, sketches, yields
from macroframe.plans.retrieval import (
    curation,
    keyword_search,
    similarity,
    starters,
    vector_table,
)
from macroframe.plans.series import preparation, quality, revisions
from macroframe.streaming import chat, downloads, routes

_ALL_JOBS = (
    # Loading
    warehouse.setup_database,
    groups.load_groups,
    groups.load_download_folder,
    groups.load_yield_files,
    groups.load_production,
    groups.read_series,
    refresh.refresh_changed_groups,
    staged.check_primary_key,
    staged.bulk_load,
    staged.upsert_staged_rows,
    exports.write_staging_csv,
    exports.write_date_partitioned,
    database.copy_to_database,
    database.sync_database,
    # Series
    preparation.clean_values,
    preparation.current_observations,
    preparation.align_series,
    preparation.interpolate_quadratic,
    preparation.backward_fill,
    preparation.forward_fill,
    preparation.resample_daily,
    preparation.prepare_daily_panel,
    revisions.point_in_time_values,
    revisions.revision_history,
    quality.audit_series_files,
    quality.series_coverage,
    quality.reconcile_stored_tables,
    # Named reports
    named.peak_unemployment,
    named.prior_month_production,
    named.lowest_ten_year_yields,
    named.quarter_indicators,
    named.latest_saudi_production,
    named.recession_unemployment,
    named.mean_participation,
    named.recent_two_year_yields,
    named.peak_qatar_production,
    named.longest_expansions,
    named.median_short_rates,
    named.last_cycle_yield_curve,
    # Other reports
    adhoc.describe_tables,
    adhoc.query_capped,
    measures.select_series,
    measures.extreme_days,
    measures.range_summary,
    measures.yearly_summary,
    measures.monthly_means,
    measures.latest_known_values,
    measures.measure_correlations,
    yields.six_month_change,
    yields.largest_yield_moves,
    yields.sort_by_date,
    yields.curve_inversions,
    cycles.join_cycles,
    cycles.curve_avg_by_cycle,
    cycles.phase_durations,
    cycles.audit_cycles,
    cycles.daily_macro_table,
    cycles.inversion_lead_times,
    cycles.contraction_impact,
    sketches.approx_yield_quantiles,
    sketches.approx_download_overlap,
    sketches.approx_frequent_questions,
    # Retrieval
    vector_table.embed_texts,
    vector_table.build_vector_table,
    vector_table.upsert_vector_table,
    vector_table.search_vector_table,
    starters.seed_examples,
    similarity.knn_join,
    similarity.knn_join_approx,
    similarity.knn_one_collection,
    similarity.retrieve_context,
    keyword_search.search_documents,
    keyword_search.search_articles,
    curation.example_usage,
    curation.check_example_sql,
    curation.missing_examples,
    # Chat
    memory.message_log,
    memory.expire_sessions,
    memory.purge_expired_messages,
    memory.chat_transcript,
    memory.turn_history,
    memory.question_history,
    prompts.assemble_prompts,
    prompts.complete_prompts,
    prompts.answer_chat_turns,
    # Assistant
    routing.answer_questions,
    text_to_sql.text_to_sql_answers,
    sql_agent.sql_agent_answers,
    chat_agent.chat_agent_tool_use,
    # Machine learning
    curves.fit_yield_curves,
    curves.yield_curve_factors,
    forecast.forecast_series,
    contraction.predict_contraction,
    questions.cluster_questions,
    questions.train_question_router,
    # Streaming
    downloads.stream_series_files,
    downloads.stream_latest_readings,
    downloads.stream_indicator_table,
    downloads.stream_download_health,
    chat.stream_chat_memory,
    chat.stream_expire_sessions,
    routes.stream_route_questions,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
